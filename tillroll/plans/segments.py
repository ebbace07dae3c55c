"""Customer segments by recency, frequency and spend (RFM) across the three sales channels.

Per customer: recency is the days from their last purchase to the latest sale
day in the data, frequency the number of distinct baskets and orders (a line
without a ticket or order number counts on its own), and spend their total net
paid. Each measure is scored 1 to 5 against quintile cut points taken with
``percentile_approx``, a merge of per-task sketches, so no task ever holds all
customers; the cut points are a handful of numbers used as literals. The three
scores map to a named segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import key_number
from tillroll.operators.joins import bounded_broadcast
from tillroll.plans import contracts as C
from tillroll.plans.channels import all_sales_lines
from tillroll.plans.reports import latest_customers
from tillroll.plans.silver import silver_frame, source_rows
from tillroll.workspace import run_dir

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segments by score ranges (inclusive) of recency r, frequency f and spend m,
# checked in this order; the last one takes everyone else.
SEGMENTS = (
    ("champions", {"r": (4, 5), "f": (4, 5), "m": (4, 5)}),
    ("loyal", {"r": (3, 5), "f": (4, 5)}),
    ("big_spenders", {"m": (5, 5)}),
    ("new", {"r": (4, 5), "f": (1, 2)}),
    ("at_risk", {"r": (1, 2), "f": (3, 5)}),
    ("hibernating", {"r": (1, 2), "f": (1, 2)}),
    ("needs_attention", {}),
)


def customer_measures(lines: DataFrame) -> DataFrame:
    """Last purchase day, frequency and spend per customer from channel sales lines."""
    purchase = F.when(F.col("number").isNotNull(), F.concat_ws("|", F.col("channel"), F.col("number")))
    return lines.groupBy("customer_sk").agg(
        F.max(key_number("sold_date_sk")).alias("last_day"),
        (F.countDistinct(purchase) + F.count(F.when(purchase.isNull(), 1))).alias("frequency"),
        F.sum("net_paid").cast("decimal(38,2)").alias("monetary"),
    )


def _score(value: Column, cuts: list) -> Column:
    """1 to 5: one plus the number of cut points the value lies above."""
    passed = [F.when(value > F.lit(c), 1).otherwise(0) for c in cuts]
    return (F.lit(1) + sum(passed[1:], passed[0])).cast("int")


def _segment() -> Column:
    scores = {"r": F.col("r_score"), "f": F.col("f_score"), "m": F.col("m_score")}
    named = F.lit(SEGMENTS[-1][0])
    for name, ranges in reversed(SEGMENTS[:-1]):
        cond = F.lit(True)
        for k, (lo, hi) in ranges.items():
            cond = cond & scores[k].between(lo, hi)
        named = F.when(cond, F.lit(name)).otherwise(named)
    return named


def score_customers(measures: DataFrame) -> DataFrame:
    """Recency in days, R, F and M scores against approximate quintile cut points, and the segment.

    One global aggregate gives the latest purchase day and every cut point; a
    later last purchase day means a better (higher) recency score.
    """
    stats = measures.agg(
        F.max("last_day").alias("as_of"),
        F.percentile_approx("last_day", QUINTILES, 10000).alias("r"),
        F.percentile_approx("frequency", QUINTILES, 10000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), QUINTILES, 10000).alias("m"),
    ).first()
    if stats["as_of"] is None:
        return measures.select(
            "customer_sk", F.lit(None).cast("bigint").alias("recency_days"), "frequency", "monetary",
            *[F.lit(None).cast("int").alias(n) for n in ("r_score", "f_score", "m_score")],
            F.lit(None).cast("string").alias("segment"),
        )
    scored = measures.select(
        "customer_sk",
        (F.lit(stats["as_of"]) - F.col("last_day")).cast("bigint").alias("recency_days"),
        "frequency", "monetary",
        _score(F.col("last_day"), list(stats["r"])).alias("r_score"),
        _score(F.col("frequency"), list(stats["f"])).alias("f_score"),
        _score(F.col("monetary").cast("double"), list(stats["m"])).alias("m_score"),
    )
    return scored.withColumn("segment", _segment())


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """RFM measures, scores and segment per customer who bought in any channel."""
    # Written once: the cut points and the scores both read the totals.
    path = f"{run_dir(spark, 'customer_segments')}/measures"
    customer_measures(all_sales_lines(spark, root)).write.parquet(path)
    measures = spark.read.parquet(path)
    customers = latest_customers(silver_frame(spark, root, C.CUSTOMER)).select(
        F.col("c_customer_sk").alias("__sk"), "c_customer_id"
    )
    customers = bounded_broadcast(customers, known_rows=source_rows(spark, root, C.CUSTOMER))
    scored = score_customers(measures)
    joined = scored.join(customers, scored["customer_sk"] == customers["__sk"], "left")
    return joined.select(
        "customer_sk", "c_customer_id", "recency_days", "frequency", "monetary",
        "r_score", "f_score", "m_score", "segment",
    )
