"""Approximate aggregates built on Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, IntegerType, LongType, StringType

# log2 of the HLL sketch's bucket count: 4096 buckets, about 1.6% relative
# standard error, a few kilobytes per sketch.
DEFAULT_LG_K = 12

_SKETCHABLE = (IntegerType, LongType, StringType, BinaryType)


def distinct_estimate(c: Column | str, dtype: DataType | None = None, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, from a mergeable HLL sketch.

    Per-task sketches are merged, so no task holds all values of a group; text
    is hashed as its exact bytes. Types the sketch does not take are compared
    through their text form. The sketch skips empty text, so every text value
    gets the same one-character prefix first: a one-to-one change that keeps
    empty text as a value of its own.
    """
    col = F.col(c) if isinstance(c, str) else c
    if dtype is not None and not isinstance(dtype, _SKETCHABLE):
        col = col.cast("string")
    if dtype is None or isinstance(dtype, StringType) or not isinstance(dtype, _SKETCHABLE):
        col = F.concat(F.lit("#"), col.cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")
