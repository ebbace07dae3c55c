"""Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, max_files: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing earlier content at ``path``.

    ``max_files`` caps the number of data files. It repartitions rather than
    coalesces, so the upstream parse keeps its full parallelism and only the
    final write runs in ``max_files`` tasks. Zstandard makes the files about a quarter smaller than
    Spark's default compression.
    """
    if max_files is not None:
        df = df.repartition(max_files)
    df.write.mode(mode).option("compression", "zstd").parquet(path)
