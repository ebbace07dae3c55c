"""Small inputs whose results were worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.joins import sales_with_returns
from tillroll.plans import segments


def test_sold_and_returned_totals(spark):
    sales = spark.createDataFrame(
        [("1", "a", 2, "10.00"), ("1", "a", 3, "5.50"), ("1", "b", 1, "4.00"), ("2", "a", 7, None), (None, "a", 9, "9.00")],
        "ticket string, item string, quantity int, paid string",
    ).withColumn("paid", F.col("paid").cast("decimal(18,2)"))
    # The second line came back in two parts; ticket 3 was never sold.
    returns = spark.createDataFrame(
        [("1", "a", 1), ("1", "a", 2), ("3", "a", 5), (None, "a", 4)], "r_ticket string, r_item string, r_quantity int"
    )
    got = sales_with_returns(
        sales, returns, ["ticket", "item"], ["r_ticket", "r_item"], ["quantity", "paid"], ["r_quantity"],
        ["ticket", "item"], ["sold", "paid", "returned"], ["bigint", "decimal(38,2)", "bigint"],
    )
    assert sorted(map(tuple, got.collect())) == [
        ("1", "a", 5, Decimal("15.50"), 3),
        ("1", "b", 1, Decimal("4.00"), 0),
        ("2", "a", 7, Decimal("0.00"), 0),
    ]


def test_customer_measures(spark):
    lines = spark.createDataFrame(
        [
            ("7", "store", "1", "2451000", "3.00"),
            ("7", "store", "1", "2451000", "4.00"),  # the same basket
            ("7", "web", "1", "2451009", "5.00"),  # the same number in another channel
            ("7", "store", None, "2451002", "1.00"),  # counts on its own
            ("8", "store", "2", "2451001", "2.00"),
        ],
        "customer_sk string, channel string, number string, sold_date_sk string, net_paid string",
    ).withColumn("net_paid", F.col("net_paid").cast("decimal(18,2)"))
    got = {r.customer_sk: (r.last_day, r.frequency, r.monetary) for r in segments.customer_measures(lines).collect()}
    assert got == {"7": (2451009, 3, Decimal("13.00")), "8": (2451001, 1, Decimal("2.00"))}


def test_five_customers_get_their_segments(spark):
    # One customer in each fifth of every measure, so the scores are the ranks 1 to 5.
    ranks = {
        "regular, recent and rich": (5, 5, 5),
        "recent and rare": (4, 1, 1),
        "average": (3, 3, 3),
        "once regular": (2, 4, 4),
        "long gone": (1, 2, 2),
    }
    measures = spark.createDataFrame(
        [(name, 2451000 + 10 * r, f, Decimal(100 * m)) for name, (r, f, m) in ranks.items()],
        "customer_sk string, last_day bigint, frequency bigint, monetary decimal(38,2)",
    )
    rows = {r.customer_sk: r for r in segments.score_customers(measures).collect()}
    assert {n: (r.r_score, r.f_score, r.m_score) for n, r in rows.items()} == ranks
    assert {n: r.segment for n, r in rows.items()} == {
        "regular, recent and rich": "champions",
        "recent and rare": "new",
        "average": "needs_attention",
        "once regular": "at_risk",
        "long gone": "hibernating",
    }
    assert rows["average"].recency_days == 20
