"""Each table's rules: one changed value in an otherwise valid row is kept or dropped."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators.standardize import standardize, standardize_to_parquet, with_reject_reason
from tillroll.plans import contracts as C

FIXTURE_SCHEMAS = {
    "store_sales": 22, "store_returns": 19, "web_sales": 32, "web_returns": 23, "catalog_sales": 33,
    "catalog_returns": 26, "customer": 16, "item": 22, "income_band": 3, "date_dim": 2, "store": 7,
    "customer_address": 4, "customer_demographics": 6, "household_demographics": 2, "call_center": 6,
    "catalog_page": 4, "reason": 3, "ship_mode": 6, "warehouse": 5, "web_page": 4, "web_site": 6,
}


def valid_row(contract):
    """A text row that passes every rule of ``contract``."""
    row = {}
    for spec in contract.columns:
        for name in spec.input_names():
            row[name] = "1" if spec.kind in ("key", "int", "money", "double") else "x"
        if spec.kind == "date":
            row[spec.name] = "2000-01-01"
    if contract is C.ITEM or contract is C.ITEM_WITH_CURRENT:
        row["i_rec_end_date"] = "2001-01-01"
    if contract is C.INCOME_BAND:
        row["ib_upper_bound"] = "2"
    if contract is C.CUSTOMER:
        row.update({"c_birth_day": "5", "c_birth_month": "3", "c_birth_year": "1980"})
        row.pop("c_last_review_date_sk", None)
    return row


def run(spark, contract, changes, n=1):
    base = valid_row(contract)
    rows = []
    for i in range(n):
        r = dict(base)
        r.update(changes[i] if isinstance(changes, list) else changes)
        rows.append(r)
    cols = list(base)
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    return standardize(df, contract).collect()


def test_schemas_match_contract_columns(spark):
    for name, contract in C.ALL_CONTRACTS.items():
        assert len(contract.columns) == FIXTURE_SCHEMAS[name], name
        base = valid_row(contract)
        df = spark.createDataFrame([tuple(base.values())], ", ".join(f"{c} string" for c in base))
        assert standardize(df, contract).columns == contract.column_names


def test_valid_rows_pass_every_contract(spark):
    for name, contract in C.ALL_CONTRACTS.items():
        assert len(run(spark, contract, {})) == 1, name


@pytest.mark.parametrize("value,expected", [(None, 0), ("x", 0), ("3000000000", 0), ("5.0", 5), ("5.7", 5)])
def test_store_sales_quantity(spark, value, expected):
    rows = run(spark, C.STORE_SALES, {"ss_quantity": value})
    assert [r.ss_quantity for r in rows] == [expected]


def test_store_sales_money_and_signs(spark):
    assert run(spark, C.STORE_SALES, {"ss_list_price": "1.005"})[0].ss_list_price == Decimal("1.01")
    assert run(spark, C.STORE_SALES, {"ss_list_price": "-0.004"})[0].ss_list_price == Decimal("0.00")
    assert run(spark, C.STORE_SALES, {"ss_net_profit": "-0.01"}) == []
    assert len(run(spark, C.STORE_SALES, {"ss_net_paid": "-1"})) == 1
    assert run(spark, C.STORE_SALES, {"ss_promo_sk": None}) == []
    assert len(run(spark, C.STORE_SALES, {"ss_ticket_number": None})) == 1


def test_channel_differences(spark):
    assert run(spark, C.WEB_SALES, {"ws_net_paid": "-1"}) == []
    assert len(run(spark, C.WEB_SALES, {"ws_web_site_sk": None})) == 1
    assert len(run(spark, C.CATALOG_SALES, {"cs_net_profit": "-5"})) == 1
    assert run(spark, C.CATALOG_SALES, {"cs_order_number": None}) == []
    assert len(run(spark, C.WEB_RETURNS, {"wr_refunded_customer_sk": None})) == 1
    assert run(spark, C.CATALOG_RETURNS, {"cr_refunded_customer_sk": None}) == []
    assert len(run(spark, C.CATALOG_RETURNS, {"cr_return_quantity": "-3"})) == 1
    assert run(spark, C.STORE_RETURNS, {"sr_fee": "-3"}) == []


def test_customer_birth_date_and_dedup(spark):
    assert run(spark, C.CUSTOMER, {})[0].DOB == dt.date(1980, 3, 5)
    for change in ({"c_birth_day": "31", "c_birth_month": "2", "c_birth_year": "2000"},
                   {"c_birth_day": None}, {"c_birth_day": "5.0"}):
        rows = run(spark, C.CUSTOMER, change)
        assert len(rows) == 1 and rows[0].DOB is None
    assert len(run(spark, C.CUSTOMER, [{"c_email_address": "a"}, {"c_email_address": "b"}], n=2)) == 1
    assert len(run(spark, C.CUSTOMER, [{"c_current_addr_sk": "1"}, {"c_current_addr_sk": "2"}], n=2)) == 2
    assert run(spark, C.CUSTOMER, {"c_first_sales_date_sk": None}) == []
    assert run(spark, C.CUSTOMER, {})[0].c_last_review_date_sk == "1"


def test_customer_accepts_either_review_date_name(spark):
    base = valid_row(C.CUSTOMER)
    base["c_last_review_date_sk"] = base.pop("c_last_review_date")
    df = spark.createDataFrame([tuple(base.values())], ", ".join(f"{c} string" for c in base))
    assert standardize(df, C.CUSTOMER).first().c_last_review_date_sk == "1"


def test_item_rules(spark):
    row = run(spark, C.ITEM, {"i_size": "medium", "i_units": "Each"})[0]
    assert (row.i_size, row.i_units) == (0.0, 0)
    assert run(spark, C.ITEM, {"i_rec_end_date": None}) == []
    assert len(run(spark, C.ITEM, {"i_rec_end_date": "2000-01-01"})) == 1
    assert run(spark, C.ITEM, {"i_rec_start_date": "2001-3-4"}) == []
    assert run(spark, C.ITEM, {"i_current_price": "-1"}) == []
    assert len(run(spark, C.ITEM_WITH_CURRENT, {"i_rec_end_date": None})) == 1
    assert run(spark, C.ITEM_WITH_CURRENT, {"i_rec_start_date": None, "i_rec_end_date": None}) == []
    assert run(spark, C.ITEM_WITH_CURRENT, {"i_rec_end_date": "1999-01-01"}) == []


def test_small_dimensions(spark):
    assert run(spark, C.DATE_DIM, {"d_date": "2001-3-4"})[0].d_date == dt.date(2001, 3, 4)
    assert run(spark, C.DATE_DIM, {"d_date": "junk"})[0].d_date is None
    assert run(spark, C.INCOME_BAND, {"ib_upper_bound": "1"}) == []
    assert run(spark, C.INCOME_BAND, {"ib_upper_bound": None}) == []
    assert run(spark, C.STORE, {"s_zip": "00601"})[0].s_zip == 601
    assert run(spark, C.STORE, {"s_zip": "26060-5906"})[0].s_zip is None
    assert run(spark, C.CUSTOMER_ADDRESS, {"ca_zip": "00601"})[0].ca_zip == "00601"
    assert run(spark, C.HOUSEHOLD_DEMOGRAPHICS, {"hd_income_band_sk": None}) == []


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("1",)], "ss_item_sk string")
    with pytest.raises(ValueError):
        standardize(df, C.STORE_SALES)


def test_empty_input_skips_write_and_keeps_earlier_output(spark, tmp_path):
    base = valid_row(C.STORE)
    schema = ", ".join(f"{c} string" for c in base)
    path = str(tmp_path / "store")
    first = standardize_to_parquet(spark.createDataFrame([tuple(base.values())], schema), C.STORE, path)
    assert (first.rows_read, first.rows_written, first.skipped) == (1, 1, False)
    second = standardize_to_parquet(spark.createDataFrame([], schema), C.STORE, path)
    assert second.skipped and second.rows_written == 0
    assert spark.read.parquet(path).count() == 1


def test_all_rejected_input_replaces_output(spark, tmp_path):
    base = valid_row(C.STORE)
    schema = ", ".join(f"{c} string" for c in base)
    path = str(tmp_path / "store")
    standardize_to_parquet(spark.createDataFrame([tuple(base.values())], schema), C.STORE, path)
    bad = dict(base, s_store_sk=None)
    audit = standardize_to_parquet(spark.createDataFrame([tuple(bad.values())], schema), C.STORE, path)
    assert (audit.rows_read, audit.rows_dropped, audit.rows_written) == (1, 1, 0)
    assert spark.read.parquet(path).count() == 0


def test_reject_reasons_partition_the_input(spark):
    changes = [{}, {"ss_promo_sk": None}, {"ss_net_profit": "-1"}, {"ss_promo_sk": None, "ss_quantity": "-1"},
               {"ss_net_paid": "-1"}]
    base = valid_row(C.STORE_SALES)
    cols = list(base)
    rows = [tuple(dict(base, **c).get(k) for k in cols) for c in changes]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    reasons = [r.reject_reason for r in with_reject_reason(df, C.STORE_SALES).collect()]
    assert reasons == [None, "missing_key", "negative_value", "missing_key", None]
    assert standardize(df, C.STORE_SALES).count() == reasons.count(None)
