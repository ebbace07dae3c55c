"""Returned units and the sale lines they came from, on lines worked out by hand."""

from pyspark.sql import functions as F

from tillroll.plans.return_lines import allocate

LINE = "ticket_number string, item_sk string, day string, amount int, quantity int"


def _shares(spark, sales, returns):
    got = allocate(spark.createDataFrame(sales, LINE), spark.createDataFrame(returns, LINE))
    return sorted(
        ((r.ticket_number, r.returned.day, r.returned.quantity, r.sold and r.sold.day, r.units) for r in got.collect()),
        key=repr,
    )


def test_first_sold_is_first_returned(spark):
    sales = [("1", "a", "20", 5, 4), ("1", "a", "9", 5, 3), ("1", "b", "1", 5, 9), ("2", "a", "1", 5, 9)]
    returns = [("1", "a", "31", 5, 6), ("1", "a", "30", 5, 2), ("1", "a", "30", 5, 0)]
    # Day 9 comes before day 20, though not as text; the last return finds one unit too few.
    assert _shares(spark, sales, returns) == [
        ("1", "30", 2, "9", 2), ("1", "31", 6, "20", 4), ("1", "31", 6, "9", 1), ("1", "31", 6, None, 1),
    ]


def test_units_without_a_sale(spark):
    sales = [(None, "a", "1", 5, 9), ("1", "a", "1", 5, 0)]
    returns = [(None, "a", "2", 5, 3), ("1", "a", "2", 5, 2), ("7", "a", "2", 5, 1)]
    assert _shares(spark, sales, returns) == [("1", "2", 2, None, 2), ("7", "2", 1, None, 1), (None, "2", 3, None, 3)]
    assert _shares(spark, sales, []) == []


def test_repeated_lines_are_lines_of_their_own(spark):
    shares = _shares(spark, [("1", "a", "1", 5, 2)] * 3, [("1", "a", "2", 5, 3)] * 2)
    assert [s[-1] for s in shares] == [1, 1, 2, 2]


def test_units_add_up(spark):
    rows = spark.range(4000).select(
        (F.col("id") % 37).cast("string").alias("ticket_number"), F.lit("a").alias("item_sk"),
        F.hash("id").cast("string").alias("day"), F.lit(1).alias("amount"), (F.abs(F.hash("id")) % 9).alias("quantity"),
    )
    sales, returns = rows.where("abs(hash(day)) % 3 > 0"), rows.where("abs(hash(day)) % 3 = 0")
    got = allocate(sales, returns)
    per_return = got.groupBy("ticket_number", "returned").agg(F.sum("units").alias("n"))
    assert per_return.where("n <> returned.quantity").count() == 0
    assert got.agg(F.sum("units")).first()[0] == returns.agg(F.sum("quantity")).first()[0]
    per_sale = got.where("sold is not null").groupBy("ticket_number", "sold").agg(F.sum("units").alias("n"))
    assert per_sale.where("n > sold.quantity").count() == 0
