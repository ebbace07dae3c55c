"""Joins: dimension enrichment and side-by-side channel totals.

Dimensions carry their whole width, so enrichment gives no hint: Spark broadcasts
one only when its size in bytes is under the session's limit, and adaptive execution
splits skewed partitions of the shuffle join otherwise. Narrow projections of a
few short columns may be broadcast behind a row-count check. A stored fact meets large
dimensions through the numbers of its rows, so that its own columns are shuffled once, not once
per dimension. Side-by-side totals are a single union plus
aggregation instead of a join, so each side is shuffled once, pre-aggregated
map-side, and a hot key collapses before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a projection of a few short columns is broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven to be at most ``max_rows``."""
    small = known_rows <= max_rows if known_rows is not None else has_at_most(df, max_rows)
    return F.broadcast(df) if small else df


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    fk: str,
    pk: str,
    prefix: str = "",
) -> DataFrame:
    """Left join a dimension that is unique on ``pk``, adding its non-key columns.

    Each added column takes ``prefix``; fact rows are neither lost nor repeated.
    """
    attrs = [c for c in dim.columns if c != pk]
    key = "__dim_key"
    side = dim.select(F.col(pk).alias(key), *[F.col(c).alias(prefix + c) for c in attrs])
    joined = fact.join(side, fact[fk] == side[key], "left")
    return joined.drop(key)


@dataclass(frozen=True)
class Lookup:
    """A dimension unique on ``pk`` that a fact names by ``fk``; its columns are added under ``prefix``."""

    dim: DataFrame
    fk: str
    pk: str
    prefix: str = ""


def enrich_stored(fact: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Like :func:`enrich` for each of ``lookups``, for a fact read from Parquet and dimensions of any size.

    Only the number of a row and a key are shuffled to a dimension, and its attributes back to the
    row. Where a row names the same member of a dimension twice, the attributes are sent once.
    Sixteen neighbouring rows travel together, as lines of one receipt have much in common and compress well.
    """
    place, block = F.col("_metadata.row_index"), ["__file", "__block"]
    keyed = fact.select("*", F.xxhash64("_metadata.file_path").alias("__file"), F.shiftright(place, 4).alias("__block"),
                        place.alias("__row"))
    out, first = keyed, {}
    for look in lookups:
        attrs = [c for c in look.dim.columns if c != look.pk]
        known = first.setdefault(id(look.dim), look)
        again = F.lit(False) if known is look else F.col(look.fk).eqNullSafe(F.col(known.fk))
        keys = keyed.where(~again).select(*[F.col(c).alias(f"_{c}") for c in (*block, "__row")], F.col(look.fk).alias("__fk"))
        side = look.dim.select(F.col(look.pk).alias("__pk"), *[F.col(c).alias(f"__{c}") for c in attrs])
        found = keys.join(side, F.col("__fk") == F.col("__pk")).drop("__fk", "__pk")
        # An equality of the rows themselves would make Spark deal out each row by itself.
        same_row = [*[F.col(c) == F.col(f"_{c}") for c in block], F.col("__row") - F.col("___row") == 0]
        out = out.join(found, same_row, "left").withColumns({
            look.prefix + c: F.col(f"__{c}") if known is look else F.when(again, F.col(known.prefix + c)).otherwise(F.col(f"__{c}"))
            for c in attrs
        }).drop(*[f"__{c}" for c in attrs], *[f"_{c}" for c in (*block, "__row")])
    return out.drop(*block, "__row")


def _total(c: Column | str, dtype: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def sales_with_returns(
    sales: DataFrame,
    returns: DataFrame,
    sales_keys: Sequence[str],
    returns_keys: Sequence[str],
    sales_measures: Sequence[str],
    returns_measures: Sequence[str],
    key_names: Sequence[str],
    measure_names: Sequence[str],
    measure_types: Sequence[str],
) -> DataFrame:
    """Sold and returned totals side by side per key, one row per key that was sold.

    Sales rows with a NULL key are left out; returns whose key was never sold
    do not appear. Returns totals are 0 where nothing came back.
    """
    n_s, n_r = len(sales_measures), len(returns_measures)
    zero = F.lit(None)
    s = sales.where(F.col(sales_keys[0]).isNotNull()).select(
        *[F.col(k).alias(n) for k, n in zip(sales_keys, key_names)],
        F.lit(True).alias("__sold"),
        *[F.col(m).alias(f"__m{i}") for i, m in enumerate(sales_measures)],
        *[zero.alias(f"__m{n_s + i}") for i in range(n_r)],
    )
    returned = returns
    for k in returns_keys:
        returned = returned.where(F.col(k).isNotNull())
    r = returned.select(
        *[F.col(k).alias(n) for k, n in zip(returns_keys, key_names)],
        F.lit(False).alias("__sold"),
        *[zero.alias(f"__m{i}") for i in range(n_s)],
        *[F.col(m).alias(f"__m{n_s + i}") for i, m in enumerate(returns_measures)],
    )
    both = s.unionByName(r)
    totals = both.groupBy(*key_names).agg(
        F.max("__sold").alias("__sold"),
        *[_total(f"__m{i}", t).alias(n) for i, (n, t) in enumerate(zip(measure_names, measure_types))],
    )
    return totals.where(F.col("__sold")).drop("__sold")


def side_by_side(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    left_measures: Sequence[str],
    right_measures: Sequence[str],
    key_names: Sequence[str],
    measure_names: Sequence[str],
    measure_types: Sequence[str],
) -> DataFrame:
    """Totals of two sources per key, one row per key found in either; a missing side is 0."""
    n_l, n_r = len(left_measures), len(right_measures)
    zero = F.lit(None)
    a = left.select(
        *[F.col(k).alias(n) for k, n in zip(left_keys, key_names)],
        *[F.col(m).alias(f"__m{i}") for i, m in enumerate(left_measures)],
        *[zero.alias(f"__m{n_l + i}") for i in range(n_r)],
    )
    b = right.select(
        *[F.col(k).alias(n) for k, n in zip(right_keys, key_names)],
        *[zero.alias(f"__m{i}") for i in range(n_l)],
        *[F.col(m).alias(f"__m{n_l + i}") for i, m in enumerate(right_measures)],
    )
    return a.unionByName(b).groupBy(*key_names).agg(
        *[_total(f"__m{i}", t).alias(n) for i, (n, t) in enumerate(zip(measure_names, measure_types))]
    )
