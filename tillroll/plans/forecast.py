"""Monthly forecast of each store's sales.

A store's forecast for a month is its yearly level times the month's share of a year. The
level is the store's own; the share is learned from all stores together, because a single
store's month is mostly chance. Recent years count more in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans import contracts as C
from tillroll.plans.retention import calendar_months
from tillroll.plans.silver import silver_frame

FORECAST_YEAR = 2002
_FADE = 2 / 3  # weight of a year against the one after it


def seasonal_forecast(monthly: DataFrame, year: int) -> DataFrame:
    """``store_sk, month, forecast_net_paid`` for the 12 months of ``year``.

    ``monthly`` has ``store_sk, year, month, net_paid`` with one row per store and month; only
    earlier years are read. Stores without an earlier sale get no forecast. Sums are exact
    decimals, so the result doesn't depend on the order of rows.
    """
    past = monthly.where(F.col("year") < year)
    weight = F.pow(F.lit(_FADE), F.lit(year - 1) - F.col("year")).cast("decimal(12,10)")
    weighted = F.sum(F.col("net_paid").cast("decimal(24,2)") * weight).cast("double")
    years = (1 - F.pow(F.lit(_FADE), F.lit(year) - F.min("year"))) / (1 - _FADE)
    levels = past.groupBy("store_sk").agg((weighted / years).alias("level"))
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    parts = past.groupBy("month").agg(weighted.alias("part"))
    # Twelve rows at most, so one task can add them up.
    shares = parts.select("month", F.try_divide("part", F.sum("part").over(Window.partitionBy(F.lit(0)))).alias("share"))
    forecast = levels.select("*", months).join(F.broadcast(shares), "month", "left")
    return forecast.select("store_sk", "month", (F.col("level") * F.coalesce("share", F.lit(0.0))).alias("forecast_net_paid"))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """``store_sk, year, month, net_paid``: what each store sold in each month of the calendar."""
    sales = silver_frame(spark, root, C.STORE_SALES).groupBy("ss_store_sk", "ss_sold_date_sk").agg(
        F.sum("ss_net_paid").alias("net_paid")
    )
    months = calendar_months(spark, root)
    dated = sales.join(months, sales["ss_sold_date_sk"] == months["month_date_sk"])
    return dated.groupBy(
        F.col("ss_store_sk").alias("store_sk"), F.floor(F.col("month") / 12).cast("int").alias("year"),
        (F.col("month") % 12 + 1).cast("int").alias("month"),
    ).agg(F.sum("net_paid").cast("decimal(38,2)").alias("net_paid"))


def compared(monthly: DataFrame, year: int) -> DataFrame:
    """Each store's forecast for the months of ``year`` beside what it sold in them, 0 without sales."""
    sold = monthly.where(F.col("year") == year).select("store_sk", "month", "net_paid")
    return seasonal_forecast(monthly, year).join(sold, ["store_sk", "month"], "left").select(
        "store_sk", "month", F.coalesce("net_paid", F.lit(0)).cast("decimal(38,2)").alias("net_paid"), "forecast_net_paid"
    )


def store_monthly_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of each store's monthly net paid from the sales of earlier years, and the actual figures."""
    return compared(monthly_sales(spark, root), FORECAST_YEAR)
