"""Plan shape: built-in expressions only, pushed filters, pruned scans, shuffles only where needed."""

import os

import pytest

from tillroll.operators.standardize import standardize
from tillroll.plans import contracts as C
from tillroll.plans import quality, reports
from tillroll.plans.silver import silver_frame
from tillroll.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("contract", [c for c in C.CONTRACT_FOR_SOURCE.values() if c.source in C.SOURCE_TABLES],
                         ids=lambda c: c.table)
def test_silver_plans_shuffle_only_to_deduplicate(spark, data_dir, contract):
    plan = plan_of(silver_frame(spark, os.path.join(data_dir, "sf0.001"), contract))
    assert ("Exchange" in plan) == bool(contract.dedup_keys)
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_required_keys_reach_the_scan_and_columns_are_pruned(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = reports.basket_stats_by_store(spark, root)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(ss_sold_date_sk)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ss_sold_time_sk" not in scan and "ss_net_paid_inc_tax" not in scan


def test_results_do_not_depend_on_input_partitioning(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "store_sales")
    for contract in (C.STORE_SALES,):
        one = sorted(map(tuple, standardize(raw.coalesce(1), contract).collect()), key=repr)
        many = sorted(map(tuple, standardize(raw.repartition(7), contract).collect()), key=repr)
        assert one == many
    customers = read_table(spark, os.path.join(data_dir, "odd"), "customer_dim")
    one = sorted(map(tuple, standardize(customers.coalesce(1), C.CUSTOMER).collect()), key=repr)
    many = sorted(map(tuple, standardize(customers.repartition(5), C.CUSTOMER).collect()), key=repr)
    assert one == many
