"""The product version in force when a sale was made.

A product is sent again with a new key and a new validity interval when its price or
description changes. A sale names one version's key, often not the one that was in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import key_number, key_text
from tillroll.operators.joins import enrich
from tillroll.plans import contracts as C
from tillroll.plans.silver import silver_frame
from tillroll.sources.tables import read_table


def in_force(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """``sales`` with the ``version_item_sk`` and ``version_price`` in force on ``sold_date``.

    ``sales`` has ``i_item_id`` and ``sold_date``. A version is in force from its start to its
    end date, both included; a missing end date leaves it open. Of several, the one that
    started last wins, then the larger key. The versions of a product travel as one short
    list, so each sale meets one row and a product that sells a lot is not gathered anywhere.
    """
    version = F.struct(
        F.col("i_rec_start_date").alias("start"), key_number("i_item_sk").alias("number"),
        F.col("i_rec_end_date").alias("end"), "i_item_sk", "i_current_price",
    )
    lists = versions.where(F.col("i_item_id").isNotNull()).groupBy("i_item_id").agg(
        F.sort_array(F.collect_set(version), asc=False).alias("versions")
    )
    open_then = F.filter("versions", lambda v: (v.start <= F.col("sold_date"))
                         & (v.end.isNull() | (v.end >= F.col("sold_date"))))
    found = enrich(sales, lists, "i_item_id", "i_item_id").withColumn("found", F.get(open_then, F.lit(0)))
    return found.withColumns({
        "version_item_sk": F.col("found.i_item_sk"), "version_price": F.col("found.i_current_price"),
    }).drop("versions", "found")


def store_sales_item_version(spark: SparkSession, root: str) -> DataFrame:
    """Every store sale with the product version of its day and that version's price."""
    sales = silver_frame(spark, root, C.STORE_SALES).select(
        "ss_ticket_number", "ss_item_sk", "ss_sold_date_sk", "ss_sales_price"
    )
    dates = silver_frame(spark, root, C.DATE_DIM).withColumnRenamed("d_date", "sold_date")
    products = read_table(spark, root, "item").where(F.col("i_item_sk").isNotNull()).groupBy(
        key_text("i_item_sk").alias("i_item_sk")
    ).agg(F.min("i_item_id").alias("i_item_id"))
    sales = enrich(enrich(sales, dates, "ss_sold_date_sk", "d_date_sk"), products, "ss_item_sk", "i_item_sk")
    return in_force(sales, silver_frame(spark, root, C.ITEM_WITH_CURRENT)).select(
        "ss_ticket_number", "ss_item_sk", "sold_date", "i_item_id", "version_item_sk", "version_price", "ss_sales_price"
    )
