"""Landing, silver and gold runs: file tiers, round trips, reruns and failures."""

import glob
import os
import re

import pytest

from tillroll.plans import contracts as C
from tillroll.plans import quality, silver


def test_capped_tables_are_written_as_at_most_three_files(spark, data_dir):
    from tillroll.plans import silver

    df = silver.silver_catalog_sales(spark, os.path.join(data_dir, "sf0.01"))
    files = {f for f in df.inputFiles()}
    assert 1 <= len(files) <= 3


def test_a_redelivery_without_a_column_fails(spark, data_dir, tmp_path):
    path = str(tmp_path / "store_sales.parquet")
    raw = spark.read.parquet(f"{data_dir}/sf0.001/store_sales.parquet")
    raw.write.parquet(path)
    assert silver.silver_store_sales(spark, str(tmp_path)).count() > 0
    raw.drop("ss_quantity").write.mode("overwrite").parquet(path)
    with pytest.raises(Exception, match="ss_quantity"):
        silver.silver_store_sales(spark, str(tmp_path)).count()


def test_an_empty_fact_still_reports_its_keys(spark):
    facts = {"web_returns": spark.createDataFrame([], "wr_item_sk bigint, wr_returned_date_sk bigint")}
    items = {"item": spark.createDataFrame([(1,)], "i_item_sk bigint"), "date_dim": spark.createDataFrame([(1,)], "d_date_sk bigint")}
    rows = quality.orphan_keys(facts, items).collect()
    assert {(r.column_name, r.rows_checked, r.orphan_rows, r.orphan_keys) for r in rows} == {
        ("wr_item_sk", 0, 0, 0), ("wr_returned_date_sk", 0, 0, 0)}


def _whole_delivery(spark, root):
    """The delivered tables, and small made-up ones for the six dimensions that the samples lack."""
    sources = {}
    for name in C.ALL_SOURCE_TABLES:
        contract = C.CONTRACT_FOR_SOURCE[name]
        if os.path.exists(f"{root}/{name}.parquet"):
            sources[name] = spark.read.parquet(f"{root}/{name}.parquet")
        else:
            key, *rest = contract.column_names
            sources[name] = spark.range(1, 20).selectExpr(f"string(id) as {key}", *[f"concat('{c} ', id) as {c}" for c in rest])
    return sources
