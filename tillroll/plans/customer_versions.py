"""A customer's history: each version of its attributes, with the days on which it held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(messages: DataFrame, key: str, day: str, order: str, gone: str, state: Sequence[str]) -> DataFrame:
    """Folds messages about customers into versions that do not overlap.

    A message tells the ``state`` columns of customer ``key`` from ``day`` on, or that the customer
    left, if ``gone``. Of several on one day the one with the largest ``order`` counts. Messages that
    repeat the state before them add no version; a state that returns after another, or after the
    customer left, is a new one. Gives ``key, version``, the state, ``valid_from_sk`` and
    ``valid_to_sk``, its last day, which is NULL while the version is open. Messages without a
    customer or day are ignored.

    A day's messages are folded before the customer's days are brought together, so a customer
    with very many messages has at most one row a day.
    """
    said = F.struct(F.col(gone).alias("gone"), *[F.when(~F.col(gone), F.col(c)).alias(c) for c in state])
    days = messages.where(F.col(key).isNotNull() & F.col(day).isNotNull()).groupBy(key, day).agg(
        F.max_by(said, F.struct(order, said)).alias("said")
    )
    by_day = Window.partitionBy(key).orderBy(day)
    changes = days.withColumn("before", F.lag("said").over(by_day)).where(~F.col("said").eqNullSafe(F.col("before")))
    return changes.withColumn("valid_to_sk", F.lead(day).over(by_day) - 1).where("not said.gone").select(
        key, F.row_number().over(by_day).alias("version"), *[F.col(f"said.{c}") for c in state],
        F.col(day).alias("valid_from_sk"), "valid_to_sk",
    )
