"""Silver standardization jobs over the raw tables.

Each ``silver_<table>(spark, root)`` reads ``<root>/<source>.parquet``, runs
the table's contract, writes the result as a Parquet table in a fresh run
folder, and returns that written table. ``silver_frame`` is the lazy variant
that reports and extracts build on, so their plans read only the columns they
need and share one optimized pipeline with the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.operators.standardize import LoadAudit, standardize, standardize_to_parquet
from tillroll.plans import contracts as C
from tillroll.plans.contract import TableContract
from tillroll.sources.tables import read_table
from tillroll.workspace import run_dir


def silver_frame(spark: SparkSession, root: str, contract: TableContract, where: Column | str | None = None) -> DataFrame:
    """The contract applied lazily to the raw table it names, or to its raw rows that satisfy ``where``.

    Filters on the result are evaluated after parsing; ``where`` reaches the scan, which then skips
    files and row groups without such rows, as for a range of days. It names raw columns, with
    their raw types, and also decides which rows a deduplicating contract chooses from.
    """
    raw = read_table(spark, root, contract.source)
    return standardize(raw if where is None else raw.where(where), contract)


def source_rows(spark: SparkSession, root: str, contract: TableContract) -> int:
    """Rows of the raw table a contract reads: an upper bound on its silver rows.

    Standardization only drops rows, so this bounds the silver table (and any
    deduplicated view of it) before it is computed. A Parquet count is answered
    from file footers without reading any column.
    """
    return read_table(spark, root, contract.source).count()


def read_written(spark: SparkSession, path: str, contract: TableContract, audit: LoadAudit) -> DataFrame:
    """The table a load wrote, or an empty frame of its schema when the load was skipped."""
    if audit.skipped:
        return spark.createDataFrame([], contract.schema_ddl())
    return spark.read.parquet(path)


def run_silver_job(spark: SparkSession, raw: DataFrame, contract: TableContract, label: str | None = None) -> DataFrame:
    """Standardize ``raw`` into a new Parquet table and return the written table."""
    path = run_dir(spark, label or f"silver_{contract.table}")
    audit = standardize_to_parquet(raw, contract, path)
    return read_written(spark, path, contract, audit)


def silver_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Run the silver job of any of the 21 tables by its silver name, e.g. ``"call_center"``."""
    return _job(spark, root, C.ALL_CONTRACTS[table])


def _job(spark: SparkSession, root: str, contract: TableContract) -> DataFrame:
    return run_silver_job(spark, read_table(spark, root, contract.source), contract)


def silver_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated store sales lines."""
    return _job(spark, root, C.STORE_SALES)


def silver_store_returns(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated store returns."""
    return _job(spark, root, C.STORE_RETURNS)


def silver_web_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated web sales lines."""
    return _job(spark, root, C.WEB_SALES)


def silver_web_returns(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated web returns."""
    return _job(spark, root, C.WEB_RETURNS)


def silver_catalog_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog sales lines with required keys; written as at most three files."""
    return _job(spark, root, C.CATALOG_SALES)


def silver_catalog_returns(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog returns with required keys."""
    return _job(spark, root, C.CATALOG_RETURNS)


def silver_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a built birth date, one row per combination of the six keys."""
    return _job(spark, root, C.CUSTOMER)


def silver_item(spark: SparkSession, root: str) -> DataFrame:
    """Items with typed prices and dates and a closed validity interval."""
    return _job(spark, root, C.ITEM)


def silver_item_with_current(spark: SparkSession, root: str) -> DataFrame:
    """Items as ``silver_item``, also keeping open versions that have no end date."""
    return run_silver_job(spark, read_table(spark, root, "item"), C.ITEM_WITH_CURRENT, "silver_item_with_current")


def silver_date_dim(spark: SparkSession, root: str) -> DataFrame:
    """The calendar: date key and a leniently parsed date."""
    return _job(spark, root, C.DATE_DIM)


def silver_store(spark: SparkSession, root: str) -> DataFrame:
    """Stores with an integer zip code."""
    return _job(spark, root, C.STORE)


def silver_household_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Households with their income band key."""
    return _job(spark, root, C.HOUSEHOLD_DEMOGRAPHICS)


def silver_income_band(spark: SparkSession, root: str) -> DataFrame:
    """Income bands whose lower bound is strictly below the upper."""
    return _job(spark, root, C.INCOME_BAND)
