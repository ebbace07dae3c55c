"""Locating and reading the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``: a Parquet file or folder named ``<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with all its columns; Catalyst prunes what a query does not use."""
    return spark.read.parquet(table_path(root, name))


def arrivals(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds the files of table ``name``: a folder, and a file name pattern.

    A table stored as a folder is its own source. Spark streams only folders, so a
    single file is found by name in the folder that holds it.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(root, name), None
    return root, f"{name}.parquet"


def row_counts(spark: SparkSession, root: str, names: list[str]) -> dict[str, int]:
    """Row counts of several raw tables in one job; Parquet answers them from file footers."""
    names = list(dict.fromkeys(names))
    frames = [read_table(spark, root, n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("t"), "rows")
              for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return {r.t: r.rows for r in out.collect()}
