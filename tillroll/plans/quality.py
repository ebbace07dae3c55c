"""Data-quality checks over the raw tables and the loads built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.sketches import DEFAULT_LG_K
from tillroll.operators.cleansing import fill_mean
from tillroll.operators.standardize import apply_rules, parsed_once, standardize_to_parquet, typed, with_reject_reason
from tillroll.plans import contracts as C
from tillroll.sources.parquet import write_parquet
from tillroll.sources.tables import read_table
from tillroll.workspace import run_dir

FACT_SOURCES = ("store_sales", "store_returns", "web_sales", "web_returns", "catalog_sales", "catalog_returns")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ orphans

# Which dimension a fact key column points to, by the column's name, and that
# dimension's key. Time-of-day keys have no dimension here.
DIMENSION_KEYS = {
    "date_dim": "d_date_sk",
    "item": "i_item_sk",
    "customer_dim": "c_customer_sk",
    "household_demographics": "hd_demo_sk",
    "store": "s_store_sk",
}


def dimension_of(column: str) -> str | None:
    """The dimension table a fact key column refers to, judged by its name."""
    if column.endswith("_date_sk"):
        return "date_dim"
    if column.endswith("_item_sk"):
        return "item"
    if column.endswith("customer_sk"):
        return "customer_dim"
    if column.endswith("hdemo_sk"):
        return "household_demographics"
    if column.endswith("_store_sk"):
        return "store"
    return None


def orphan_keys(facts: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: rows with a key, rows whose key is in no dimension row, and such keys.

    Each fact is unpivoted to (column, key) and pre-aggregated per distinct key
    before the one join with the dimensions' distinct keys, so the shuffle
    carries distinct keys with counts, not fact rows.
    """
    per_key = []
    for table, df in facts.items():
        checks = [(c, dimension_of(c)) for c in df.columns if dimension_of(c)]
        if not checks:
            continue
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("dimension"), F.col(c).cast("bigint").alias("key"))
            for c, d in checks
        ])).alias("k")).select("k.*")
        per_key.append(
            stacked.groupBy("column_name", "dimension", "key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "*")
        )
        # A column whose table is empty still gets its row.
        per_key.append(df.sparkSession.createDataFrame(
            [(table, c, d, None, 0) for c, d in checks],
            "table_name string, column_name string, dimension string, key bigint, rows bigint",
        ))
    keys = _union_all(per_key)
    known = _union_all([
        dimensions[name].select(F.lit(name).alias("dimension"), F.col(pk).cast("bigint").alias("key"))
        for name, pk in DIMENSION_KEYS.items() if name in dimensions
    ]).where(F.col("key").isNotNull()).distinct().withColumn("known", F.lit(True))
    joined = keys.join(known, ["dimension", "key"], "left")
    present = F.col("key").isNotNull()
    orphan = present & F.col("known").isNull()
    return joined.groupBy("table_name", "column_name", "dimension").agg(
        F.coalesce(F.sum(F.when(present, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
    )


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose dimension key matches no dimension row, per fact table and key column."""
    facts = {t: read_table(spark, root, t) for t in FACT_SOURCES}
    dims = {d: read_table(spark, root, d) for d in DIMENSION_KEYS}
    return orphan_keys(facts, dims)


# ------------------------------------------------------------ duplicates

def duplicate_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeated rows and the largest copy count of one table.

    Rows are equal when every column is equal, NULL equal to NULL. Copies are
    counted map-side first, so a row repeated many times shrinks before the
    shuffle.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.max("__copies"), F.lit(1)).cast("bigint").alias("max_copies"),
    ).select(
        F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies",
    )


def fact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in each raw fact table."""
    return _union_all([duplicate_rows(t, read_table(spark, root, t)) for t in FACT_SOURCES])


# ------------------------------------------------------------ profile

def profile_cells(table_name: str, df: DataFrame) -> DataFrame:
    """Every value of ``df`` as one (table, column, text) cell, NULL kept as NULL.

    The text is prefixed with one fixed character: a one-to-one change that
    lets the distinct sketch count empty text, which it would otherwise skip.
    """
    text = df.select(*[F.concat(F.lit("#"), F.col(c).cast("string")).alias(c) for c in df.columns])
    cells = text.unpivot([], df.columns, "column_name", "value")
    return cells.select(F.lit(table_name).alias("table_name"), "column_name", "value")


def profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: the table's rows, the column's NULLs and an estimate of its distinct values.

    All tables' cells go through one grouping by (table, column): each task
    keeps one count and one mergeable HLL sketch per column it sees, so the
    shuffle carries a few sketches per task, never the values. A table with no
    rows still reports each of its columns, with zeros.
    """
    cells = None
    for name, df in tables.items():
        part = profile_cells(name, df)
        cells = part if cells is None else cells.unionByName(part)
    stats = cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("value", DEFAULT_LG_K)), F.lit(0)).alias("distinct_estimate"),
    )
    columns = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns],
                                    "table_name string, column_name string")
    out = F.broadcast(columns).join(stats, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_estimate")],
    )


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of every column of every raw table."""
    return profile(spark, {t: read_table(spark, root, t) for t in C.SOURCE_TABLES})


# ------------------------------------------------------------ rejects and fills

def store_sales_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Store sales rows that standardization drops, unchanged, each with the reason.

    Writes the silver table and, beside it, a quarantine table of the rejected
    rows; every input row lands in exactly one of them. Returns the quarantine.
    """
    raw = read_table(spark, root, "store_sales")
    base = run_dir(spark, "store_sales_rejects")
    standardize_to_parquet(raw, C.STORE_SALES, f"{base}/silver")
    rejected = with_reject_reason(raw, C.STORE_SALES).where(F.col("reject_reason").isNotNull())
    write_parquet(rejected, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def mean_filled(raw: DataFrame, contract=C.STORE_SALES) -> DataFrame:
    """Standardize with each missing measure replaced by its column mean instead of 0."""
    parsed = typed(raw, contract)
    return apply_rules(parsed_once(fill_mean(parsed, list(contract.fill_zero)), contract), contract)


def store_sales_mean_fill(spark: SparkSession, root: str) -> DataFrame:
    """Store sales standardized with mean fill, written as a Parquet table and read back."""
    path = run_dir(spark, "store_sales_mean_fill")
    write_parquet(mean_filled(read_table(spark, root, "store_sales")), path)
    return spark.read.parquet(path)
