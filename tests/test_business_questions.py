"""Item versions, profit statement, households, retention and forecast on inputs worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import forecast, households, item_versions, profit, retention
from tillroll.workspace import shared_dir

DAY = dt.date


def test_version_in_force_on_the_day_of_sale(spark):
    versions = spark.createDataFrame(
        [
            ("1", "A", DAY(2000, 1, 1), DAY(2000, 6, 30), 1.0),
            ("2", "A", DAY(2000, 6, 30), DAY(2000, 12, 31), 2.0),  # overlaps the first on one day
            ("9", "A", DAY(2002, 1, 1), None, 9.0),
            ("10", "A", DAY(2002, 1, 1), None, 10.0),  # same start: the larger key as a number
            ("3", None, DAY(2000, 1, 1), None, 3.0),
        ],
        "i_item_sk string, i_item_id string, i_rec_start_date date, i_rec_end_date date, i_current_price double",
    )
    days = [("A", DAY(1999, 12, 31), None), ("A", DAY(2000, 1, 1), "1"), ("A", DAY(2000, 6, 30), "2"), ("A", DAY(2000, 12, 31), "2"),
            ("A", DAY(2001, 5, 5), None), ("A", DAY(2030, 1, 1), "10"), ("A", None, None), (None, DAY(2001, 1, 1), None), ("B", DAY(2001, 1, 1), None)]
    sales = spark.createDataFrame([*days, days[1]], "i_item_id string, sold_date date, expected string")
    rows = item_versions.in_force(sales, versions).collect()
    assert len(rows) == len(days) + 1
    assert all(r.version_item_sk == r.expected and r.version_price == (r.expected and float(r.expected)) for r in rows)


def test_missing_outlets_are_told_from_subtotals(spark):
    lines = spark.createDataFrame(
        [("store", "1", 5, 0, 2), ("store", "1", 5, 1, -3), ("store", None, 7, 0, 1), ("web", None, 1, 0, 1)],
        "channel string, outlet_sk string, sales_amount int, returned_amount int, profit int",
    )
    for name in profit.AMOUNTS:
        lines = lines.withColumn(name, F.col(name).cast("decimal(18,2)"))
    got = {tuple(r[:3]): tuple(map(int, r[3:])) for r in profit.statement(lines).collect()}
    assert got == {
        ("outlet", "store", "1"): (10, 1, -1), ("outlet", "store", None): (7, 0, 1), ("outlet", "web", None): (1, 0, 1),
        ("channel", "store", None): (17, 1, 0), ("channel", "web", None): (1, 0, 1), ("total", None, None): (18, 1, 1),
    }


def test_households_follow_long_chains_and_shared_addresses(spark):
    chain = [(1000 - i, a) for i in range(300) for a in (i, i + 1)]  # each moved next to the one before
    shared = [(5000 + i, 7777) for i in range(2000)]
    alone = [(1, None), (2, None), (3, 8000), (3, 8001), (None, 0)]
    rows = spark.createDataFrame([*chain, *shared, *alone, *chain[:5]], "c_customer_sk long, c_current_addr_sk long")
    got = {r.c_customer_sk: (r.household_sk, r.members) for r in households.households(rows.repartition(5)).collect()}
    expected = {c: (701, 300) for c, _ in chain} | {c: (5000, 2000) for c, _ in shared} | {c: (c, 1) for c in (1, 2, 3)}
    assert got == expected
    assert households.households(rows.limit(0)).count() == 0


def test_only_the_households_themselves_are_left_on_disk(spark, data_dir):
    folder = os.path.join(shared_dir(spark), "tillroll")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert households.customer_households(spark, os.path.join(data_dir, "sf0.001")).count() > 0
    (left,) = set(os.listdir(folder)) - before
    assert left.startswith("customer-households")


def test_retention_counts_months_since_the_first_purchase(spark):
    month = 2000 * 12  # January 2000
    sales = [("a", month, 5), ("a", month, 1), ("a", month + 13, 2), ("b", month, 3), ("b", month + 13, 4), ("b", month + 2, 1), ("c", month + 11, 9), (None, month, 99)]
    lines = spark.createDataFrame(sales, "customer_sk string, month int, net_paid int").withColumn("net_paid", F.col("net_paid").cast("decimal(18,2)"))
    got = {tuple(r) for r in retention.cohort_retention(lines).collect()}
    assert got == {
        (2000, 1, 0, 2, 2, 1.0, Decimal(9)), (2000, 1, 2, 2, 1, 0.5, Decimal(1)), (2000, 1, 13, 2, 2, 1.0, Decimal(6)),
        (2000, 12, 0, 1, 1, 1.0, Decimal(9)),
    }


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_forecasts_beat_last_year_and_ignore_the_future(spark, data_dir, sample):
    monthly = forecast.monthly_sales(spark, os.path.join(data_dir, sample)).cache()
    rows = forecast.compared(monthly, 2002).collect()
    stores = {r.store_sk for r in monthly.where("year < 2002").collect()}
    assert sorted((r.store_sk, r.month) for r in rows) == sorted((s, m) for s in stores for m in range(1, 13))
    before = {(r.store_sk, r.month): r.net_paid for r in monthly.where("year = 2001").collect()}
    errors = [
        (float(r.forecast_net_paid - float(r.net_paid)) ** 2, float(before.get((r.store_sk, r.month), 0) - r.net_paid) ** 2)
        for r in rows
    ]
    assert sum(own for own, _ in errors) <= 0.65 * sum(repeated for _, repeated in errors)
    # Other sales in the forecast year and later change no forecast.
    other = monthly.where("year < 2002").unionByName(monthly.where("year >= 2002 and month > 6").withColumn("net_paid", F.col("net_paid") * 3))
    changed = {(r.store_sk, r.month): r.forecast_net_paid for r in forecast.compared(other, 2002).collect()}
    assert changed == {(r.store_sk, r.month): r.forecast_net_paid for r in rows}


def test_forecast_of_a_store_that_opened_late(spark):
    rows = [(s, y, m, 10 if s == "old" else 20) for s, start in (("old", 1999), ("new", 2001)) for y in range(start, 2002) for m in range(1, 13)]
    monthly = spark.createDataFrame([*rows, ("future", 2002, 1, 5)], "store_sk string, year int, month int, net_paid int")
    got = {(r.store_sk, r.month): round(r.forecast_net_paid, 6) for r in forecast.seasonal_forecast(monthly, 2002).collect()}
    assert got == {(s, m): v for s, v in (("old", 10.0), ("new", 20.0)) for m in range(1, 13)}
    assert forecast.seasonal_forecast(monthly, 1990).count() == 0
