"""Store sales kept so that looking up one day, item or customer reads a small part of the table.

Rows are written along a curve that keeps rows close that are close in all three columns, in
files whose recorded smallest and largest values then cover little of each column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans import contracts as C
from tillroll.plans.silver import silver_frame
from tillroll.workspace import run_dir, stored, temporary_tables

LOOKUPS = ("ss_sold_date_sk", "ss_item_sk", "ss_customer_sk")
# Each column is cut into 2 ** BITS parts with about equally many rows.
BITS = 6
# A file of a million sales stays well under a Parquet block, so that each file is one block.
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 128


def _text_position(c: str) -> Column:
    """A number that orders short text such as keys as Parquet does, by its first seven bytes."""
    first = F.rpad(F.hex(F.encode(F.coalesce(c, F.lit("")), "utf-8")), 14, "0")
    return F.conv(first, 16, 10).cast("double")


def clustered(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """``df`` in about ``files`` partitions, each with rows that are close in all text ``columns``."""
    positions = {f"__position_{i}": _text_position(c) for i, c in enumerate(columns)}
    parts = [f"__part_{i}" for i in range(len(columns))]
    placed = df.withColumns(positions)
    cuts = QuantileDiscretizer(inputCols=list(positions), outputCols=parts, numBuckets=2**BITS, relativeError=0.002)
    placed = cuts.fit(placed).transform(placed)
    # Takes one bit of each column in turn, the highest first.
    curve = reduce(lambda a, b: a.bitwiseOR(b), [
        F.shiftleft(F.shiftright(F.col(part).cast("bigint"), bit).bitwiseAND(F.lit(1)), bit * len(parts) + i)
        for i, part in enumerate(parts) for bit in range(BITS)
    ])
    order = [curve, *columns]
    return placed.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*df.columns)


def read_shares(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How much of a written table a filter on one value reads, per column.

    ``column_name, rows_written, blocks, read_share``: the share of the table's files whose smallest
    and largest value enclose the value looked up, on average over the values of all rows. Each file
    is taken to be one block. Counts rows up to the bounds of each file instead of comparing every value with every file.
    """
    shares = []
    for column in columns:
        value = F.col(column).alias("value")
        bounds = table.groupBy(F.col("_metadata.file_path")).agg(F.min(column).alias("low"), F.max(column).alias("high"))
        # Values by their first characters, so that running totals aren't taken in one task.
        counts = table.groupBy(value).agg(F.count("*").alias("rows")).where("value is not null")
        counts = counts.withColumn("start", F.substring("value", 1, 4))
        starts = counts.groupBy("start").agg(F.sum("rows").alias("n")).select(
            "start", (F.sum("n").over(Window.orderBy("start")) - F.col("n")).alias("before")
        )
        upto = counts.join(starts, "start").select("value", "rows", (
            F.col("before") + F.sum("rows").over(Window.partitionBy("start").orderBy("value"))
        ).alias("upto"))
        figures = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
            table.agg(F.count("*").alias("rows_written"), F.count(column).alias("known")),
            bounds.agg(F.count("*").alias("blocks")),
            bounds.join(upto, F.col("low") == F.col("value")).agg(F.sum(F.col("upto") - F.col("rows")).alias("below")),
            bounds.join(upto, F.col("high") == F.col("value")).agg(F.sum("upto").alias("through")),
        ])
        shares.append(figures.agg(
            F.lit(column).alias("column_name"), F.sum("rows_written").alias("rows_written"), F.sum("blocks").alias("blocks"),
            F.try_divide(F.sum("through") - F.sum("below"), F.sum("blocks") * F.sum("known")).alias("read_share"),
        ))
    return reduce(DataFrame.unionByName, shares)


def write_clustered(sales: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, least_files: int = LEAST_FILES) -> DataFrame:
    """Writes standardized store sales to ``path``, replacing what is there, and returns the table."""
    with temporary_tables(sales.sparkSession):
        kept = stored(sales, "store-sales")
        rows = kept.count()
        laid_out = clustered(kept, LOOKUPS, max(least_files, rows // rows_per_file + 1)) if rows else kept
        laid_out.write.mode("overwrite").parquet(path)
    return sales.sparkSession.read.schema(sales.schema).parquet(path)


def clustered_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write the store sales clustered by day, item and customer; the share of it that lookups read."""
    table = write_clustered(silver_frame(spark, root, C.STORE_SALES), run_dir(spark, "clustered_store_sales"))
    return read_shares(table, LOOKUPS)
