"""Extracts of stored facts: the rows of plain joins, with the fact shuffled once."""

import re

import pytest

from tillroll.operators.joins import Lookup, enrich, enrich_stored


@pytest.fixture
def orders(spark, tmp_path):
    """Made-up orders with repeated rows, missing and unknown keys, in several files."""
    rows = spark.range(500).selectExpr(
        "string(id div 2 % 97) as note", "if(id % 7 = 0, null, string(id % 40)) as bill", "if(id % 3 = 0, string(id % 11), string(id % 40)) as ship",
        "string(id % 23) as item")
    rows.repartition(3).write.parquet(str(tmp_path / "orders"))
    return spark.read.parquet(str(tmp_path / "orders"))


def _lookups(spark):
    people = spark.range(30).selectExpr("string(id) as id", "if(id % 5 = 0, null, concat('name ', id)) as name", "id as age")
    items = spark.range(20).selectExpr("string(id) as id", "concat('item ', id) as title")
    return [Lookup(people, "bill", "id", "bill_"), Lookup(people, "ship", "id", "ship_"), Lookup(items, "item", "id")]


def test_stored_facts_get_the_same_rows_as_plain_joins(spark, orders):
    lookups, expected = _lookups(spark), orders
    for look in lookups:
        expected = enrich(expected, look.dim, look.fk, look.pk, look.prefix)
    found = enrich_stored(orders, lookups)
    assert found.columns == expected.columns and found.count() == 500
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_stored_facts_are_shuffled_once_for_all_dimensions(spark, orders):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = enrich_stored(orders, _lookups(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only one scan reads the column that no dimension needs.
    assert len(re.findall(r"FileScan parquet \[note", plan)) == 1
    assert len(re.findall(r"hashpartitioning\(__file#\d+L, __block#\d+L, ", plan)) == 1
