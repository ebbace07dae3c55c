"""Row and column cleansing operators on DataFrames.

The fills are narrow projections, though :func:`fill_mean` first aggregates the means;
:func:`dedup_first` shuffles on its keys. Row rules are part of the table contracts, see
:mod:`tillroll.operators.standardize`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType


def zero_of(df: DataFrame, column: str) -> Column:
    return F.lit(0).cast(df.schema[column].dataType)


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL becomes 0 in the listed numeric columns (NaN too, for doubles)."""
    wanted = set(columns)
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in wanted:
            if isinstance(field.dataType, (DoubleType, FloatType)):
                c = F.nanvl(c, F.lit(None).cast(field.dataType))
            c = F.coalesce(c, zero_of(df, field.name)).alias(field.name)
        out.append(c)
    return df.select(*out)


def fill_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """NULL becomes the given literal in each listed column, cast to the column's type."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in values:
            c = F.coalesce(c, F.lit(values[field.name]).cast(field.dataType)).alias(field.name)
        out.append(c)
    return df.select(*out)


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Exact mean of each listed column over its non-NULL values, as a fill value.

    Integral columns are truncated toward zero; decimals are rounded half away
    from zero to their scale; a column with no value gives 0. The work is one
    global aggregate (partial per task, one row to the driver).
    """
    if not columns:
        return {}
    aggs = []
    for c in columns:
        aggs.append(F.sum(c).alias(f"s_{c}"))
        aggs.append(F.count(c).alias(f"n_{c}"))
    row = df.agg(*aggs).first()
    means: dict[str, object] = {}
    for c in columns:
        total, n = row[f"s_{c}"], row[f"n_{c}"]
        dtype = df.schema[c].dataType
        if not n:
            means[c] = 0
        elif isinstance(dtype, IntegralType):
            q = abs(int(total)) // int(n)
            means[c] = q if int(total) >= 0 else -q
        elif isinstance(dtype, DecimalType):
            exact = Decimal(total) / Decimal(n)
            means[c] = exact.quantize(Decimal(1).scaleb(-dtype.scale), rounding=ROUND_HALF_UP)
        else:
            means[c] = float(total) / n
    return means


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL becomes the column's mean over its non-NULL values (see :func:`column_means`)."""
    means = column_means(df, columns)
    return fill_values(df, {c: (str(v) if isinstance(v, Decimal) else v) for c, v in means.items()})


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per key group: the first by ``order``.

    Without an explicit order the remaining columns, ascending with NULLs
    first, break ties, so the survivor is deterministic. ``row_number() == 1``
    lets Spark insert a partial group limit before the shuffle, so a hot key
    sends at most one row per input partition across the network.
    """
    if order is None:
        order = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
