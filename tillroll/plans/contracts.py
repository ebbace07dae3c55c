"""The 21 silver table contracts: six facts and fifteen dimensions.

Column lists are in output order. Facts zero-fill every measure before the
sign rules run, so a missing or unparseable measure becomes a valid 0. The
store and web channels drop loss-making lines (negative profit); catalog
keeps them, as it has no sign rule at all.
"""

from __future__ import annotations

from tillroll.plans.contract import (
    BIRTH_DATE,
    DATE,
    DOUBLE,
    INT,
    LENIENT_DATE,
    ColumnSpec,
    TableContract,
    keys,
    moneys,
    texts,
)

# The fifteen money columns shared by web and catalog sales, without prefix.
_ORDER_MONEY = (
    "wholesale_cost", "list_price", "sales_price", "ext_discount_amt", "ext_sales_price",
    "ext_wholesale_cost", "ext_list_price", "ext_tax", "coupon_amt", "ext_ship_cost",
    "net_paid", "net_paid_inc_tax", "net_paid_inc_ship", "net_paid_inc_ship_tax", "net_profit",
)


def _prefixed(prefix: str, names: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(f"{prefix}{n}" for n in names)


# ---------------------------------------------------------------- facts

_SS_KEYS = ("ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_cdemo_sk", "ss_hdemo_sk",
            "ss_addr_sk", "ss_store_sk", "ss_promo_sk")
_SS_MONEY = ("ss_wholesale_cost", "ss_list_price", "ss_sales_price", "ss_ext_discount_amt",
             "ss_ext_sales_price", "ss_ext_wholesale_cost", "ss_ext_list_price", "ss_ext_tax",
             "ss_coupon_amt", "ss_net_paid", "ss_net_paid_inc_tax", "ss_net_profit")

STORE_SALES = TableContract(
    table="store_sales",
    source="store_sales",
    columns=keys(*_SS_KEYS, "ss_ticket_number") + (ColumnSpec("ss_quantity", INT),) + moneys(*_SS_MONEY),
    fill_zero=("ss_quantity",) + _SS_MONEY,
    non_negative=("ss_quantity",) + tuple(c for c in _SS_MONEY if c not in ("ss_net_paid", "ss_net_paid_inc_tax")),
    required=_SS_KEYS,
)

_SR_KEYS = ("sr_returned_date_sk", "sr_item_sk", "sr_customer_sk", "sr_cdemo_sk", "sr_hdemo_sk",
            "sr_addr_sk", "sr_store_sk", "sr_reason_sk")
_SR_MONEY = ("sr_return_amt", "sr_return_tax", "sr_return_amt_inc_tax", "sr_fee", "sr_return_ship_cost",
             "sr_refunded_cash", "sr_reversed_charge", "sr_store_credit", "sr_net_loss")

STORE_RETURNS = TableContract(
    table="store_returns",
    source="store_returns",
    columns=keys(*_SR_KEYS, "sr_ticket_number") + (ColumnSpec("sr_return_quantity", INT),) + moneys(*_SR_MONEY),
    fill_zero=("sr_return_quantity",) + _SR_MONEY,
    non_negative=("sr_return_quantity",) + _SR_MONEY,
    required=_SR_KEYS,
)

_WS_KEYS = ("ws_sold_date_sk", "ws_ship_date_sk", "ws_item_sk", "ws_bill_customer_sk", "ws_bill_cdemo_sk",
            "ws_bill_hdemo_sk", "ws_bill_addr_sk", "ws_ship_customer_sk", "ws_ship_cdemo_sk",
            "ws_ship_hdemo_sk", "ws_ship_addr_sk", "ws_web_page_sk", "ws_web_site_sk", "ws_ship_mode_sk",
            "ws_warehouse_sk", "ws_order_number")
_WS_MONEY = _prefixed("ws_", _ORDER_MONEY)

WEB_SALES = TableContract(
    table="web_sales",
    source="web_sales",
    columns=keys(*_WS_KEYS) + (ColumnSpec("ws_quantity", INT),) + moneys(*_WS_MONEY),
    fill_zero=("ws_quantity",) + _WS_MONEY,
    non_negative=("ws_quantity",) + _WS_MONEY,
    required=tuple(k for k in _WS_KEYS if k not in ("ws_web_site_sk", "ws_order_number")),
)

_WR_KEYS = ("wr_returned_date_sk", "wr_item_sk", "wr_refunded_customer_sk", "wr_refunded_cdemo_sk",
            "wr_refunded_hdemo_sk", "wr_refunded_addr_sk", "wr_returning_customer_sk",
            "wr_returning_cdemo_sk", "wr_returning_hdemo_sk", "wr_returning_addr_sk", "wr_web_page_sk",
            "wr_reason_sk", "wr_order_number")
_WR_MONEY = ("wr_return_amt", "wr_return_tax", "wr_return_amt_inc_tax", "wr_fee", "wr_return_ship_cost",
             "wr_refunded_cash", "wr_reversed_charge", "wr_account_credit", "wr_net_loss")

WEB_RETURNS = TableContract(
    table="web_returns",
    source="web_returns",
    columns=keys(*_WR_KEYS) + (ColumnSpec("wr_return_quantity", INT),) + moneys(*_WR_MONEY),
    fill_zero=("wr_return_quantity",) + _WR_MONEY,
    non_negative=("wr_return_quantity",) + _WR_MONEY,
    required=("wr_returned_date_sk", "wr_item_sk", "wr_refunded_cdemo_sk", "wr_refunded_hdemo_sk",
              "wr_refunded_addr_sk", "wr_web_page_sk", "wr_reason_sk"),
)

_CS_KEYS = ("cs_sold_date_sk", "cs_ship_date_sk", "cs_bill_customer_sk", "cs_bill_cdemo_sk",
            "cs_bill_hdemo_sk", "cs_bill_addr_sk", "cs_ship_customer_sk", "cs_ship_cdemo_sk",
            "cs_ship_hdemo_sk", "cs_ship_addr_sk", "cs_call_center_sk", "cs_catalog_page_sk",
            "cs_ship_mode_sk", "cs_warehouse_sk", "cs_item_sk", "cs_promo_sk", "cs_order_number")
_CS_MONEY = _prefixed("cs_", _ORDER_MONEY)

CATALOG_SALES = TableContract(
    table="catalog_sales",
    source="catalog_sales",
    columns=keys(*_CS_KEYS) + (ColumnSpec("cs_quantity", INT),) + moneys(*_CS_MONEY),
    fill_zero=("cs_quantity",) + _CS_MONEY,
    required=tuple(k for k in _CS_KEYS if k not in ("cs_ship_cdemo_sk", "cs_ship_hdemo_sk", "cs_ship_addr_sk")),
    max_files=3,
)

_CR_KEYS = ("cr_returned_date_sk", "cr_item_sk", "cr_refunded_customer_sk", "cr_refunded_cdemo_sk",
            "cr_refunded_hdemo_sk", "cr_refunded_addr_sk", "cr_returning_customer_sk",
            "cr_returning_cdemo_sk", "cr_returning_hdemo_sk", "cr_returning_addr_sk", "cr_call_center_sk",
            "cr_catalog_page_sk", "cr_ship_mode_sk", "cr_warehouse_sk", "cr_reason_sk", "cr_order_number")
_CR_MONEY = ("cr_return_amount", "cr_return_tax", "cr_return_amt_inc_tax", "cr_fee", "cr_return_ship_cost",
             "cr_refunded_cash", "cr_reversed_charge", "cr_store_credit", "cr_net_loss")

CATALOG_RETURNS = TableContract(
    table="catalog_returns",
    source="catalog_returns",
    columns=keys(*_CR_KEYS) + (ColumnSpec("cr_return_quantity", INT),) + moneys(*_CR_MONEY),
    fill_zero=("cr_return_quantity",) + _CR_MONEY,
    required=("cr_returned_date_sk", "cr_item_sk", "cr_refunded_customer_sk", "cr_refunded_cdemo_sk",
              "cr_refunded_hdemo_sk", "cr_refunded_addr_sk", "cr_call_center_sk", "cr_catalog_page_sk",
              "cr_ship_mode_sk", "cr_warehouse_sk", "cr_reason_sk"),
)

# ----------------------------------------------------------- dimensions

_CUSTOMER_KEYS = ("c_customer_sk", "c_current_cdemo_sk", "c_current_hdemo_sk", "c_current_addr_sk",
                  "c_first_shipto_date_sk", "c_first_sales_date_sk")

CUSTOMER = TableContract(
    table="customer",
    source="customer_dim",
    columns=(
        keys("c_customer_sk")
        + texts("c_customer_id")
        + keys(*_CUSTOMER_KEYS[1:])
        # Some extracts already carry the "_sk" name; either is accepted.
        + (ColumnSpec("c_last_review_date_sk", "key", ("c_last_review_date", "c_last_review_date_sk")),)
        + texts("c_salutation", "c_first_name", "c_last_name", "c_preferred_cust_flag")
        + (ColumnSpec("DOB", BIRTH_DATE, ("c_birth_day", "c_birth_month", "c_birth_year")),)
        + texts("c_birth_country", "c_login", "c_email_address")
    ),
    required=_CUSTOMER_KEYS,
    dedup_keys=_CUSTOMER_KEYS,
)

ITEM = TableContract(
    table="item",
    source="item",
    columns=(
        keys("i_item_sk")
        + texts("i_item_id")
        + (ColumnSpec("i_rec_start_date", DATE), ColumnSpec("i_rec_end_date", DATE))
        + texts("i_item_desc")
        + (ColumnSpec("i_current_price", DOUBLE), ColumnSpec("i_wholesale_cost", DOUBLE))
        + keys("i_brand_id") + texts("i_brand")
        + keys("i_class_id") + texts("i_class")
        + keys("i_category_id") + texts("i_category")
        + keys("i_manufact_id") + texts("i_manufact")
        + (ColumnSpec("i_size", DOUBLE),)
        + texts("i_formulation", "i_color")
        + (ColumnSpec("i_units", INT),)
        + texts("i_container")
        + keys("i_manager_id")
        + texts("i_product_name")
    ),
    fill_zero=("i_current_price", "i_wholesale_cost", "i_size", "i_units"),
    non_negative=("i_current_price", "i_wholesale_cost", "i_size", "i_units"),
    start_not_after_end=("i_rec_start_date", "i_rec_end_date"),
    required=("i_item_sk", "i_category_id", "i_manufact_id", "i_manager_id"),
)

# Items whose missing end date marks the current, still open version.
ITEM_WITH_CURRENT = ITEM.with_changes(open_end=True)

INCOME_BAND = TableContract(
    table="income_band",
    source="income_band",
    columns=keys("ib_income_band_sk") + (ColumnSpec("ib_lower_bound", INT), ColumnSpec("ib_upper_bound", INT)),
    lower_below_upper=("ib_lower_bound", "ib_upper_bound"),
    required=("ib_income_band_sk",),
)

DATE_DIM = TableContract(
    table="date_dim",
    source="date_dim",
    columns=keys("d_date_sk") + (ColumnSpec("d_date", LENIENT_DATE),),
    required=("d_date_sk",),
)

STORE = TableContract(
    table="store",
    source="store",
    columns=keys("s_store_sk") + texts("s_store_id", "s_store_name", "s_city", "s_state", "s_country")
    + (ColumnSpec("s_zip", INT),),
    required=("s_store_sk",),
)

HOUSEHOLD_DEMOGRAPHICS = TableContract(
    table="household_demographics",
    source="household_demographics",
    columns=keys("hd_demo_sk", "hd_income_band_sk"),
    required=("hd_demo_sk", "hd_income_band_sk"),
)


def _text_dimension(table: str, key: str, *attributes: str, max_files: int | None = None) -> TableContract:
    return TableContract(
        table=table,
        source=table,
        columns=keys(key) + texts(*attributes),
        required=(key,),
        max_files=max_files,
    )


CUSTOMER_ADDRESS = _text_dimension("customer_address", "ca_address_sk", "ca_country", "ca_state", "ca_zip")
CUSTOMER_DEMOGRAPHICS = _text_dimension(
    "customer_demographics", "cd_demo_sk", "cd_gender", "cd_marital_status", "cd_education_status",
    "cd_purchase_estimate", "cd_credit_rating", max_files=3,
)
CALL_CENTER = _text_dimension("call_center", "cc_call_center_sk", "cc_call_center_id", "cc_name", "cc_city",
                              "cc_state", "cc_country")
CATALOG_PAGE = _text_dimension("catalog_page", "cp_catalog_page_sk", "cp_catalog_page_id", "cp_department",
                               "cp_catalog_number")
REASON = _text_dimension("reason", "r_reason_sk", "r_reason_id", "r_reason_desc")
SHIP_MODE = _text_dimension("ship_mode", "sm_ship_mode_sk", "sm_ship_mode_id", "sm_type", "sm_code",
                            "sm_carrier", "sm_contract")
WAREHOUSE = _text_dimension("warehouse", "w_warehouse_sk", "w_warehouse_name", "w_city", "w_state", "w_country")
WEB_PAGE = _text_dimension("web_page", "wp_web_page_sk", "wp_web_page_id", "wp_url", "wp_type")
WEB_SITE = _text_dimension("web_site", "web_site_sk", "web_site_id", "web_name", "web_city", "web_state",
                           "web_country")

FACTS = (STORE_SALES, STORE_RETURNS, WEB_SALES, WEB_RETURNS, CATALOG_SALES, CATALOG_RETURNS)
DIMENSIONS = (
    CUSTOMER, ITEM, INCOME_BAND, DATE_DIM, STORE, CUSTOMER_ADDRESS, CUSTOMER_DEMOGRAPHICS,
    HOUSEHOLD_DEMOGRAPHICS, CALL_CENTER, CATALOG_PAGE, REASON, SHIP_MODE, WAREHOUSE, WEB_PAGE, WEB_SITE,
)
ALL_CONTRACTS = {c.table: c for c in FACTS + DIMENSIONS}

# The tables a raw extract delivers, with the silver contract for each, in run order.
SOURCE_TABLES = (
    "store_sales", "store_returns", "web_sales", "web_returns", "catalog_sales", "catalog_returns",
    "customer_dim", "item", "date_dim", "store", "household_demographics", "income_band",
)
# The full delivery of 21 tables, for extracts that include the nine text dimensions.
ALL_SOURCE_TABLES = SOURCE_TABLES + (
    "customer_address", "customer_demographics", "call_center", "catalog_page", "reason", "ship_mode",
    "warehouse", "web_page", "web_site",
)
CONTRACT_FOR_SOURCE = {
    "store_sales": STORE_SALES,
    "store_returns": STORE_RETURNS,
    "web_sales": WEB_SALES,
    "web_returns": WEB_RETURNS,
    "catalog_sales": CATALOG_SALES,
    "catalog_returns": CATALOG_RETURNS,
    "customer_dim": CUSTOMER,
    "item": ITEM,
    "date_dim": DATE_DIM,
    "store": STORE,
    "household_demographics": HOUSEHOLD_DEMOGRAPHICS,
    "income_band": INCOME_BAND,
    **{c.source: c for c in (CUSTOMER_ADDRESS, CUSTOMER_DEMOGRAPHICS, CALL_CENTER, CATALOG_PAGE, REASON, SHIP_MODE,
                             WAREHOUSE, WEB_PAGE, WEB_SITE)},
}
