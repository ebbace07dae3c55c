"""Streaming jobs over a folder of raw tables, each a file or a folder of files ``<table>.parquet``.

Each run uses a fresh sink and checkpoint folder under the session's shared
checkpoint folder and returns the table the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import contracts as C
from tillroll.plans.contract import TableContract
from tillroll.sources.tables import arrivals, read_table
from tillroll.streaming.daily_totals import run_daily_totals
from tillroll.streaming.silver_stream import run_silver_stream
from tillroll.streaming.windowed import run_windowed_daily_sales
from tillroll.workspace import run_dir


def _silver_stream(spark: SparkSession, root: str, contract: TableContract) -> DataFrame:
    base = run_dir(spark, f"stream_silver_{contract.table}")
    schema = read_table(spark, root, contract.source).schema
    source, glob = arrivals(spark, root, contract.source)
    return run_silver_stream(spark, source, schema, contract, f"{base}/table", f"{base}/checkpoint", glob=glob)


def stream_silver_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store sales standardized as they arrive, appended to a Parquet table."""
    return _silver_stream(spark, root, C.STORE_SALES)


def stream_silver_web_sales(spark: SparkSession, root: str) -> DataFrame:
    """Web sales standardized as they arrive, appended to a Parquet table."""
    return _silver_stream(spark, root, C.WEB_SALES)


def stream_silver_catalog_sales(spark: SparkSession, root: str) -> DataFrame:
    """Catalog sales standardized as they arrive, appended to a Parquet table."""
    return _silver_stream(spark, root, C.CATALOG_SALES)


def stream_silver_store_returns(spark: SparkSession, root: str) -> DataFrame:
    """Store returns standardized as they arrive, appended to a Parquet table."""
    return _silver_stream(spark, root, C.STORE_RETURNS)


def stream_channel_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per-channel, per-day running totals upserted as the three sales tables stream in."""
    base = run_dir(spark, "stream_channel_daily_sales")
    sources = {}
    for channel in ("store", "web", "catalog"):
        source, glob = arrivals(spark, root, f"{channel}_sales")
        sources[channel] = (source, read_table(spark, root, f"{channel}_sales").schema, glob)
    return run_daily_totals(spark, sources, f"{base}/table", f"{base}/checkpoint")


def windowed_daily_sales_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per-store daily totals, each day written once the watermark passes it; too-late rows dropped."""
    base = run_dir(spark, "windowed_daily_sales_with_watermark")
    schema = read_table(spark, root, "store_sales").schema
    source, glob = arrivals(spark, root, "store_sales")
    return run_windowed_daily_sales(spark, source, schema, f"{base}/table", f"{base}/checkpoint", glob=glob)
