WITH parsed AS (
  SELECT
    CAST(ws_sold_date_sk AS VARCHAR) AS ws_sold_date_sk,
    CAST(ws_ship_date_sk AS VARCHAR) AS ws_ship_date_sk,
    CAST(ws_item_sk AS VARCHAR) AS ws_item_sk,
    CAST(ws_bill_customer_sk AS VARCHAR) AS ws_bill_customer_sk,
    CAST(ws_bill_cdemo_sk AS VARCHAR) AS ws_bill_cdemo_sk,
    CAST(ws_bill_hdemo_sk AS VARCHAR) AS ws_bill_hdemo_sk,
    CAST(ws_bill_addr_sk AS VARCHAR) AS ws_bill_addr_sk,
    CAST(ws_ship_customer_sk AS VARCHAR) AS ws_ship_customer_sk,
    CAST(ws_ship_cdemo_sk AS VARCHAR) AS ws_ship_cdemo_sk,
    CAST(ws_ship_hdemo_sk AS VARCHAR) AS ws_ship_hdemo_sk,
    CAST(ws_ship_addr_sk AS VARCHAR) AS ws_ship_addr_sk,
    CAST(ws_web_page_sk AS VARCHAR) AS ws_web_page_sk,
    CAST(ws_web_site_sk AS VARCHAR) AS ws_web_site_sk,
    CAST(ws_ship_mode_sk AS VARCHAR) AS ws_ship_mode_sk,
    CAST(ws_warehouse_sk AS VARCHAR) AS ws_warehouse_sk,
    CAST(ws_order_number AS VARCHAR) AS ws_order_number,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(CAST(ws_quantity AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(CAST(ws_quantity AS VARCHAR)), '^[+-]?[0-9]+') AS INTEGER) END, 0) AS INTEGER) AS ws_quantity,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_wholesale_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_wholesale_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_list_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_list_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_sales_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_sales_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_ext_discount_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_ext_discount_amt) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_ext_discount_amt,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_ext_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_ext_sales_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_ext_sales_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_ext_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_ext_wholesale_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_ext_wholesale_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_ext_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_ext_list_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_ext_list_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_ext_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_ext_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_ext_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_coupon_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_coupon_amt) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_coupon_amt,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_ext_ship_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_ext_ship_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_ext_ship_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_net_paid), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_net_paid) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_net_paid,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_net_paid_inc_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_net_paid_inc_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_net_paid_inc_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_net_paid_inc_ship), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_net_paid_inc_ship) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_net_paid_inc_ship,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_net_paid_inc_ship_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_net_paid_inc_ship_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_net_paid_inc_ship_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ws_net_profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_net_profit) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ws_net_profit
  FROM web_sales
)
SELECT * FROM parsed
WHERE ws_quantity >= 0
  AND ws_wholesale_cost >= 0
  AND ws_list_price >= 0
  AND ws_sales_price >= 0
  AND ws_ext_discount_amt >= 0
  AND ws_ext_sales_price >= 0
  AND ws_ext_wholesale_cost >= 0
  AND ws_ext_list_price >= 0
  AND ws_ext_tax >= 0
  AND ws_coupon_amt >= 0
  AND ws_ext_ship_cost >= 0
  AND ws_net_paid >= 0
  AND ws_net_paid_inc_tax >= 0
  AND ws_net_paid_inc_ship >= 0
  AND ws_net_paid_inc_ship_tax >= 0
  AND ws_net_profit >= 0
  AND ws_sold_date_sk IS NOT NULL
  AND ws_ship_date_sk IS NOT NULL
  AND ws_item_sk IS NOT NULL
  AND ws_bill_customer_sk IS NOT NULL
  AND ws_bill_cdemo_sk IS NOT NULL
  AND ws_bill_hdemo_sk IS NOT NULL
  AND ws_bill_addr_sk IS NOT NULL
  AND ws_ship_customer_sk IS NOT NULL
  AND ws_ship_cdemo_sk IS NOT NULL
  AND ws_ship_hdemo_sk IS NOT NULL
  AND ws_ship_addr_sk IS NOT NULL
  AND ws_web_page_sk IS NOT NULL
  AND ws_ship_mode_sk IS NOT NULL
  AND ws_warehouse_sk IS NOT NULL
