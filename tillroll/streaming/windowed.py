"""Per-store daily sales over a stream, finalized by an event-time watermark.

Event time is the sale's calendar day, derived from its Julian date key
(2440588 is 1970-01-01), so no join is needed. Each store's day is a one-day
tumbling window. In append mode a window is written once, when the watermark
(the latest event time seen minus the allowed lateness) passes its end; rows
that arrive after their day was finalized are dropped, and state for finished
days is discarded, so the state stays bounded however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions import key_number
from tillroll.plans import contracts as C
from tillroll.streaming.silver_stream import raw_stream, standardized_stream

# The Julian day number of 1970-01-01.
EPOCH_JULIAN_DAY = 2440588

DAILY_SCHEMA = "store_sk string, sale_date date, lines bigint, quantity bigint, net_paid decimal(38,2)"


def _day(days: F.Column) -> F.Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def sale_day(date_key: str) -> F.Column:
    """The day a Julian date key names."""
    return _day(key_number(date_key) - F.lit(EPOCH_JULIAN_DAY))


def sale_time(date_key: str) -> F.Column:
    """Midnight in UTC of the day a Julian date key names, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(sale_day(date_key)).cast("bigint") * 86400)


def daily_store_sales(kept: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Finalized per-store daily totals from a stream of standardized store sales."""
    timed = kept.select(
        F.col("ss_store_sk").alias("store_sk"), sale_time("ss_sold_date_sk").alias("event_time"),
        "ss_quantity", "ss_net_paid",
    ).where(F.col("event_time").isNotNull())
    daily = timed.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", "1 day"), "store_sk"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ss_quantity").cast("bigint").alias("quantity"),
        F.sum("ss_net_paid").cast("decimal(38,2)").alias("net_paid"),
    )
    return daily.select("store_sk", _day(F.unix_seconds("window.start") / 86400).alias("sale_date"), "lines", "quantity", "net_paid")


def start_windowed_daily_sales(
    spark: SparkSession,
    source: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "30 days",
    available_now: bool = True,
) -> StreamingQuery:
    kept = standardized_stream(raw_stream(spark, source, schema, glob, max_files_per_trigger), C.STORE_SALES)
    writer = (
        daily_store_sales(kept, lateness).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def run_windowed_daily_sales(
    spark: SparkSession,
    source: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "30 days",
) -> DataFrame:
    """Process every arrived file and return the days finalized so far."""
    query = start_windowed_daily_sales(spark, source, schema, sink, checkpoint, glob, max_files_per_trigger, lateness)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(DAILY_SCHEMA).parquet(sink)
