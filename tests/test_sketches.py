"""Approximate queries against exact brute-force answers computed from the reference SQL."""

import os

import pytest

from compare import duck
from tillroll.plans import quality, reports
from tillroll.plans.reference_sql import reference_sql


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_distinct_customers_within_ten_percent(spark, data_dir, sample):
    root = os.path.join(data_dir, sample)
    con = duck(root)
    exact = dict(((r[0], r[1]), (r[2], r[3])) for r in con.sql(f"""
        WITH ss AS ({reference_sql('silver_store_sales')}), d AS ({reference_sql('silver_date_dim')})
        SELECT ss_store_sk, date_trunc('month', d.d_date)::DATE, COUNT(*), COUNT(DISTINCT ss_customer_sk)
        FROM ss JOIN d ON ss.ss_sold_date_sk = d.d_date_sk WHERE d.d_date IS NOT NULL GROUP BY 1, 2""").fetchall())
    got = {(r.store_sk, r.month): (r.lines, r.customers_estimate)
           for r in reports.approx_distinct_customers_by_store_month(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (lines, distinct) in exact.items():
        assert got[key][0] == lines
        assert abs(got[key][1] - distinct) <= 0.1 * distinct, key


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_profile_counts_exact_and_distinct_within_ten_percent(spark, data_dir, sample):
    root = os.path.join(data_dir, sample)
    con = duck(root)
    rows = quality.table_profile(spark, root).collect()
    tables = {r.table_name for r in rows}
    assert len(tables) == 12
    for r in rows:
        n, nulls, distinct = con.execute(
            f'SELECT COUNT(*), COUNT(*) - COUNT("{r.column_name}"), COUNT(DISTINCT "{r.column_name}") FROM {r.table_name}'
        ).fetchone()
        assert (r.rows, r.nulls) == (n, nulls), (r.table_name, r.column_name)
        assert abs(r.distinct_estimate - distinct) <= 0.1 * distinct, (r.table_name, r.column_name)


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_quantiles_are_present_values_within_rank_tolerance(spark, data_dir, sample):
    root = os.path.join(data_dir, sample)
    con = duck(root)
    sources = {"store": ("silver_store_sales", "ss_net_paid"), "web": ("silver_web_sales", "ws_net_paid"),
               "catalog": ("silver_catalog_sales", "cs_net_paid")}
    got = {r.channel: r for r in reports.net_paid_quantiles_by_channel(spark, root).collect()}
    assert set(got) == set(sources)
    for channel, (table, column) in sources.items():
        values = sorted(v for (v,) in con.execute(f"SELECT {column} FROM ({reference_sql(table)})").fetchall())
        n = len(values)
        assert got[channel].lines == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[channel], name)
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (channel, name)


def test_heavy_hitters_cover_every_item_above_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duck(root)
    n = con.execute(f"SELECT COUNT(*) FROM ({reference_sql('silver_store_sales')})").fetchone()[0]
    counts = dict(con.execute(f"SELECT ss_item_sk, COUNT(*) FROM ({reference_sql('silver_store_sales')}) GROUP BY 1").fetchall())
    got = {r.item_sk: r.lines_estimate for r in reports.heavy_hitter_items(spark, root).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * n
