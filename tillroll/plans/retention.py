"""How many customers come back in the months after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import key_text
from tillroll.plans.channels import all_sales_lines
from tillroll.sources.tables import read_table


def calendar_months(spark: SparkSession, root: str) -> DataFrame:
    """``month_date_sk`` and the month it lies in, counted from year 0, for each day of the calendar."""
    month = (F.col("d_year") * 12 + F.col("d_moy") - 1).alias("month")
    return read_table(spark, root, "date_dim").select(key_text("d_date_sk").alias("month_date_sk"), month).where(
        "month_date_sk is not null and month is not null"
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Retention by cohort from ``customer_sk``, ``month`` and ``net_paid`` of each sale.

    Sales are first summed by customer and month, so the shuffle by customer, which finds
    the first month, has one row for each month in which somebody bought.
    """
    monthly = sales.where("customer_sk is not null").groupBy("customer_sk", "month").agg(F.sum("net_paid").alias("net_paid"))
    first = F.min("month").over(Window.partitionBy("customer_sk"))
    counted = monthly.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("net_paid").cast("decimal(38,2)").alias("net_paid")
    )
    # All customers of a cohort bought in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"), (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"), "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "net_paid",
    )


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the month of their first purchase, and how many buy again in each later month, on any channel."""
    sales = all_sales_lines(spark, root)
    months = calendar_months(spark, root)
    return cohort_retention(sales.join(months, sales["sold_date_sk"] == months["month_date_sk"]))
