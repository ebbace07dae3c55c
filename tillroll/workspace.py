"""Where jobs put the tables they write.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and the driver see them and a lost
executor's work can be recomputed from them. Each run takes a fresh folder. Only
tables that a job wrote on its way to a result are removed, once it is done with them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_TEMPORARY: ContextVar[tuple[list[str], ...]] = ContextVar("temporary", default=())


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the setting is absent and Spark runs in local mode, as in tests, a
    fresh local folder is made and set; on a cluster the setting is required.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{shared_dir(spark)}/tillroll/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    Later steps then start from files that outlive any executor, and a value that
    depends on the order of arrival is fixed once. Executors delete the shuffle files
    of the steps before when the driver collects its garbage, which is asked for here.
    Within :func:`temporary_tables` the table is deleted at the end; with ``keep`` it outlives
    the innermost such block, and belongs to the one around it, if any.
    """
    spark, schema, path = df.sparkSession, df.schema, run_dir(df.sparkSession, label)
    blocks = _TEMPORARY.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)


def shuffled(side: DataFrame) -> DataFrame:
    """``side`` of a join, never to be broadcast.

    Spark takes a stored table for as small as its files, but columns of ids and groups
    take many times that in the driver's memory.
    """
    return side.hint("merge")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that :func:`stored` writes within, at the end.

    What is read after that must have been written with ``keep``.
    """
    written: list[str] = []
    token = _TEMPORARY.set((*_TEMPORARY.get(), written))
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for name in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
