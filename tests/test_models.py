"""Customer segments against exact measures, and the return model on held-out lines."""

import math
import os
from decimal import Decimal

from pyspark.sql import functions as F

from compare import duck
from tillroll.plans import propensity, segments
from tillroll.plans.reference_sql import reference_sql

MEASURES_SQL = """
WITH lines AS (
  SELECT ss_customer_sk AS customer_sk, 'store' AS channel, ss_ticket_number AS number,
         CAST(ss_sold_date_sk AS BIGINT) AS day, ss_net_paid AS net_paid FROM silver_store_sales
  UNION ALL SELECT ws_bill_customer_sk, 'web', ws_order_number, CAST(ws_sold_date_sk AS BIGINT), ws_net_paid FROM silver_web_sales
  UNION ALL SELECT cs_bill_customer_sk, 'catalog', cs_order_number, CAST(cs_sold_date_sk AS BIGINT), cs_net_paid FROM silver_catalog_sales
)
SELECT customer_sk, (SELECT MAX(day) FROM lines) - MAX(day) AS recency_days,
       COUNT(DISTINCT CASE WHEN number IS NOT NULL THEN channel || '|' || number END)
         + COUNT(*) FILTER (WHERE number IS NULL) AS frequency,
       SUM(net_paid) AS monetary
FROM lines GROUP BY customer_sk
"""


def _with_silver(sql):
    ctes = ", ".join(f"{n} AS ({reference_sql(n)})" for n in ("silver_store_sales", "silver_web_sales", "silver_catalog_sales"))
    return f"WITH {ctes} SELECT * FROM ({sql})"


def test_segments_measures_are_exact_and_scores_ordered(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {r[0]: (r[1], r[2], r[3]) for r in duck(root).execute(_with_silver(MEASURES_SQL)).fetchall()}
    rows = segments.customer_segments(spark, root).collect()
    assert len(rows) == len({r.customer_sk for r in rows}) == len(exact)
    names = {name for name, _ in segments.SEGMENTS}
    for r in rows:
        assert (r.recency_days, r.frequency, Decimal(r.monetary)) == exact[r.customer_sk]
        assert all(1 <= s <= 5 for s in (r.r_score, r.f_score, r.m_score))
        assert r.segment in names
    # A more recent purchase never scores worse on recency, and more spend never scores worse on spend.
    by_recency = sorted(rows, key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(by_recency, by_recency[1:]))
    by_spend = sorted(rows, key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(by_spend, by_spend[1:]))


def test_return_model_is_calibrated_on_held_out_lines(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = propensity.return_propensity_model(spark, root)
    counts = duck(root).execute(f"""
        WITH s AS ({reference_sql('silver_store_sales')}), r AS ({reference_sql('silver_store_returns')})
        SELECT COUNT(*), COUNT(*) FILTER (WHERE EXISTS (
          SELECT 1 FROM r WHERE r.sr_ticket_number = s.ss_ticket_number AND r.sr_item_sk = s.ss_item_sk))
        FROM s""").fetchone()
    assert scored.count() == counts[0]
    assert scored.agg(F.sum("returned")).first()[0] == counts[1]
    holdout = scored.where(F.col("split") == "holdout").select("returned", "return_probability").collect()
    assert len(holdout) > 100
    base = sum(r.returned for r in holdout) / len(holdout)
    mean_score = sum(r.return_probability for r in holdout) / len(holdout)
    assert abs(mean_score - base) < 0.05

    def log_loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(log_loss(r.return_probability, r.returned) for r in holdout) / len(holdout)
    train_rate = scored.where(F.col("split") == "train").agg(F.avg("returned")).first()[0]
    base_loss = sum(log_loss(train_rate, r.returned) for r in holdout) / len(holdout)
    assert model_loss <= base_loss * 1.02
