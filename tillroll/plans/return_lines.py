"""Which sale line each returned unit came from, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import key_number
from tillroll.plans import contracts as C
from tillroll.plans.silver import silver_frame

_GROUP = ("ticket_number", "item_sk")


def allocate(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Shares out returned units over the sale lines of the same ticket and item.

    Both inputs have ``ticket_number, item_sk, day, amount, quantity``; within a ticket and item
    the lines of each side queue up by day, amount and quantity. Laid end to end, they cover the
    units 0, 1, 2 and so on, and a return line takes from the sale lines that cover the same
    units. One row per pair that shares ``units``, with the lines as ``sold`` and ``returned``;
    units beyond the last sold one, or without a ticket, form a row whose ``sold`` is NULL.
    Lines without units are left out.

    Both sides travel together, so each is shuffled once and no line meets another in a join.
    """
    line = F.struct("day", "amount", "quantity")
    sides = sales.where("ticket_number is not null").select(*_GROUP, line.alias("sold"), F.lit(None).alias("returned")).unionByName(
        returns.where("ticket_number is not null").select(*_GROUP, F.lit(None).alias("sold"), line.alias("returned"))
    ).where("coalesce(sold, returned).quantity > 0")

    group = Window.partitionBy(*_GROUP)
    queue = F.coalesce("sold", "returned")
    so_far = group.orderBy(key_number(queue.day), queue.amount, queue.quantity).rowsBetween(Window.unboundedPreceding, 0)
    ends = sides.withColumns({
        "sold_end": F.when(F.col("sold").isNotNull(), F.sum("sold.quantity").over(so_far)),
        "returned_end": F.when(F.col("returned").isNotNull(), F.sum("returned.quantity").over(so_far)),
    }).withColumn("start", F.coalesce("sold_end", "returned_end") - queue.quantity)

    # From each start to the next, one sale line and one return line are current.
    by_start = group.orderBy("start")
    until_here = by_start.rowsBetween(Window.unboundedPreceding, 0)
    current = {c: F.last(c, ignorenulls=True).over(until_here) for c in ("sold", "returned", "sold_end", "returned_end")}
    spans = ends.select(*_GROUP, "start", F.lead("start").over(by_start).alias("next"),
                        *[column.alias(name) for name, column in current.items()])
    end = F.least("next", "returned_end")
    covered = F.least(end, F.greatest("start", F.coalesce("sold_end", F.lit(0))))
    parts = F.array(
        F.struct(F.col("sold"), (covered - F.col("start")).alias("units")),
        F.struct(F.lit(None).cast(spans.schema["sold"].dataType).alias("sold"), (end - covered).alias("units")),
    )
    shared = spans.where("returned is not null").select(*_GROUP, "returned", F.inline(parts)).where("units > 0")
    unknown = returns.where("ticket_number is null and quantity > 0").select(
        *_GROUP, line.alias("returned"), F.lit(None).alias("sold"), F.col("quantity").cast("bigint").alias("units")
    )
    return shared.unionByName(unknown)


def return_line_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Every returned unit in the stores with the sale line it came from, if any."""
    sales = silver_frame(spark, root, C.STORE_SALES).selectExpr(
        "ss_ticket_number ticket_number", "ss_item_sk item_sk", "ss_sold_date_sk day", "ss_sales_price amount",
        "ss_quantity quantity",
    )
    returns = silver_frame(spark, root, C.STORE_RETURNS).selectExpr(
        "sr_ticket_number ticket_number", "sr_item_sk item_sk", "sr_returned_date_sk day", "sr_return_amt amount",
        "sr_return_quantity quantity",
    )
    return allocate(sales, returns).selectExpr(
        *_GROUP, "returned.day returned_date_sk", "returned.amount return_amt", "returned.quantity returned_quantity",
        "sold.day sold_date_sk", "sold.amount sales_price", "sold.quantity sold_quantity", "units",
    )
