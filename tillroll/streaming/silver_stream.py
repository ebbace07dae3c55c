"""Continuous silver loads: raw files arriving in a folder, standardized as they come.

The stream reads new Parquet files in arrival (modification time) order,
applies the same contract as the batch job row by row, and appends kept rows to
a Parquet table through Spark's file sink. The sink's metadata log and the
checkpoint's offset log make the load exactly-once: a stop and restart at any
point resumes after the last committed batch, so no row is lost or written
twice, and the table equals the batch job's output as a multiset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.standardize import standardize
from tillroll.plans.contract import TableContract


def raw_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files under ``source`` (optionally matching ``glob``) as a stream of raw rows."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def standardized_stream(raw: DataFrame, contract: TableContract) -> DataFrame:
    """The contract applied row by row to a stream; contracts that deduplicate need the batch job."""
    if contract.dedup_keys:
        raise ValueError(f"{contract.table} deduplicates across rows; use the batch job")
    return standardize(raw, contract)


def start_silver_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    contract: TableContract,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load; with ``available_now`` it processes what has arrived, then stops."""
    rows = standardized_stream(raw_stream(spark, source, schema, glob, max_files_per_trigger), contract)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def run_silver_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    contract: TableContract,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file that has arrived, wait for the stream to finish, and return the sink table."""
    query = start_silver_stream(spark, source, schema, contract, sink, checkpoint, glob, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(contract.schema_ddl()).parquet(sink)
