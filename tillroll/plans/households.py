"""Households: customers who share an address, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import components
from tillroll.sources.tables import read_table
from tillroll.workspace import stored, temporary_tables


def households(customers: DataFrame) -> DataFrame:
    """``c_customer_sk, household_sk, members`` for each customer of ``c_customer_sk, c_current_addr_sk`` rows.

    A customer may have several rows with different addresses. Each address links its
    customers to the smallest of them, so an address with many customers gives as many
    links, not one for every pair. ``household_sk`` is the household's smallest key.
    """
    known = customers.where("c_customer_sk is not null").select("c_customer_sk", "c_current_addr_sk").distinct()
    known = stored(known, "customer-addresses")
    addresses = known.where("c_current_addr_sk is not null")
    least = addresses.groupBy("c_current_addr_sk").agg(F.min("c_customer_sk").alias("b"))
    links = addresses.join(least, "c_current_addr_sk").select(F.col("c_customer_sk").alias("a"), "b")
    root = components(links).withColumnRenamed("node", "c_customer_sk")
    placed = known.select("c_customer_sk").distinct().join(root, "c_customer_sk", "left").select(
        "c_customer_sk", F.coalesce("root", "c_customer_sk").alias("household_sk")
    )
    members = placed.groupBy("household_sk").agg(F.count("*").alias("members"))
    return placed.join(members, "household_sk").select("c_customer_sk", "household_sk", "members")


def customer_households(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's household and its size, from the addresses of all deliveries."""
    with temporary_tables(spark):
        return stored(households(read_table(spark, root, "customer_dim")), "customer-households", keep=True)
