"""Reading the text tables, and exact ASCII text helpers."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HOME = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
# bytes.split() without arguments splits at exactly these.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``.

    Python workers are also told where the driver found this package, so that a
    checkout works without being installed.
    """
    known = spark.sparkContext.environment
    if _HOME not in known.get("PYTHONPATH", "").split(os.pathsep):
        known["PYTHONPATH"] = os.pathsep.join(filter(None, [known.get("PYTHONPATH"), _HOME]))
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def keyed_text(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, the text as UTF-8 bytes (null text: empty) and further columns."""
    text: Column = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary")).alias("text")
    return docs.select("doc_id", text, *more)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few Python copies of texts exist at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
