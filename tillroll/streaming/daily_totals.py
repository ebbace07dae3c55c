"""Running per-channel, per-day sales totals kept up to date from sales streams.

The three channels' standardized sales streams are unioned and aggregated per
(channel, sold date key) in update mode: the state store holds the running
totals, and every micro-batch emits only the days it changed. ``foreachBatch``
upserts those rows into the result table. Without a table format that merges
in place, the table is a series of snapshots: batch ``k`` writes
``versions/v=k`` from the last committed snapshot with the changed days
replaced, then appends ``k`` to a commit log. A replayed batch rewrites the
same snapshot, so the upsert is idempotent and restarts never count a row twice.
No watermark is set, so no row is ever dropped for arriving late; the state
grows with the number of distinct days, not with the rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.plans.channels import CHANNELS, Channel
from tillroll.streaming.silver_stream import raw_stream, standardized_stream

KEYS = ["channel", "sold_date_sk"]
TOTALS_SCHEMA = "channel string, sold_date_sk string, lines bigint, quantity bigint, net_paid decimal(38,2)"


def channel_lines(raw: DataFrame, channel: Channel) -> DataFrame:
    """One channel's kept sales rows as (channel, sold date key, quantity, net paid)."""
    kept = standardized_stream(raw, channel.sales)
    return kept.select(
        F.lit(channel.name).alias("channel"),
        F.col(channel.sold_date).alias("sold_date_sk"),
        F.col(channel.quantity).alias("quantity"),
        F.col(channel.net_paid).alias("net_paid"),
    )


def running_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("net_paid").cast("decimal(38,2)").alias("net_paid"),
    )


COMMITS_SCHEMA = "batch_id bigint"


def ensure_commit_log(spark: SparkSession, table: str) -> None:
    """Create the commit log if it is missing; appending no rows leaves an existing log unchanged."""
    spark.createDataFrame([], COMMITS_SCHEMA).write.mode("append").parquet(f"{table}/commits")


def _last_commit(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{table}/commits")
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return commits.agg(F.max("batch_id")).first()[0]


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The result table as of its last committed batch (empty before the first)."""
    ensure_commit_log(spark, table)
    last = _last_commit(spark, table)
    if last is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{table}/versions/v={last}")


def upsert_into(table: str):
    """A ``foreachBatch`` function that upserts a batch's changed totals into ``table``."""

    def upsert(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        last = _last_commit(spark, table, before=batch_id)
        if last is None:
            current = spark.createDataFrame([], TOTALS_SCHEMA)
        else:
            current = spark.read.schema(TOTALS_SCHEMA).parquet(f"{table}/versions/v={last}")
        updates = changed.select("channel", "sold_date_sk", "lines", "quantity", "net_paid")
        merged = current.join(updates.select(*KEYS), KEYS, "left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(f"{table}/versions/v={batch_id}")
        spark.createDataFrame([(batch_id,)], COMMITS_SCHEMA).write.mode("append").parquet(f"{table}/commits")

    return upsert


def start_daily_totals(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, StructType, str | None]],
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the totals stream; ``sources`` maps a channel name to (folder, raw schema, file glob)."""
    ensure_commit_log(spark, table)
    frames = []
    for channel in CHANNELS:
        if channel.name in sources:
            folder, schema, glob = sources[channel.name]
            frames.append(channel_lines(raw_stream(spark, folder, schema, glob, max_files_per_trigger), channel))
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    writer = (
        running_totals(lines).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_into(table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_daily_totals(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, StructType, str | None]],
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every arrived file, wait for the stream to finish, and return the result table."""
    query = start_daily_totals(spark, sources, table, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_totals(spark, table)
