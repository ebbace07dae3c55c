WITH parsed AS (
  SELECT
    CAST(cs_sold_date_sk AS VARCHAR) AS cs_sold_date_sk,
    CAST(cs_ship_date_sk AS VARCHAR) AS cs_ship_date_sk,
    CAST(cs_bill_customer_sk AS VARCHAR) AS cs_bill_customer_sk,
    CAST(cs_bill_cdemo_sk AS VARCHAR) AS cs_bill_cdemo_sk,
    CAST(cs_bill_hdemo_sk AS VARCHAR) AS cs_bill_hdemo_sk,
    CAST(cs_bill_addr_sk AS VARCHAR) AS cs_bill_addr_sk,
    CAST(cs_ship_customer_sk AS VARCHAR) AS cs_ship_customer_sk,
    CAST(cs_ship_cdemo_sk AS VARCHAR) AS cs_ship_cdemo_sk,
    CAST(cs_ship_hdemo_sk AS VARCHAR) AS cs_ship_hdemo_sk,
    CAST(cs_ship_addr_sk AS VARCHAR) AS cs_ship_addr_sk,
    CAST(cs_call_center_sk AS VARCHAR) AS cs_call_center_sk,
    CAST(cs_catalog_page_sk AS VARCHAR) AS cs_catalog_page_sk,
    CAST(cs_ship_mode_sk AS VARCHAR) AS cs_ship_mode_sk,
    CAST(cs_warehouse_sk AS VARCHAR) AS cs_warehouse_sk,
    CAST(cs_item_sk AS VARCHAR) AS cs_item_sk,
    CAST(cs_promo_sk AS VARCHAR) AS cs_promo_sk,
    CAST(cs_order_number AS VARCHAR) AS cs_order_number,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(CAST(cs_quantity AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(CAST(cs_quantity AS VARCHAR)), '^[+-]?[0-9]+') AS INTEGER) END, 0) AS INTEGER) AS cs_quantity,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_wholesale_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_wholesale_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_list_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_list_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_sales_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_sales_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_ext_discount_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_ext_discount_amt) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_ext_discount_amt,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_ext_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_ext_sales_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_ext_sales_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_ext_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_ext_wholesale_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_ext_wholesale_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_ext_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_ext_list_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_ext_list_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_ext_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_ext_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_ext_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_coupon_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_coupon_amt) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_coupon_amt,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_ext_ship_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_ext_ship_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_ext_ship_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_net_paid), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_net_paid) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_net_paid,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_net_paid_inc_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_net_paid_inc_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_net_paid_inc_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_net_paid_inc_ship), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_net_paid_inc_ship) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_net_paid_inc_ship,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_net_paid_inc_ship_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_net_paid_inc_ship_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_net_paid_inc_ship_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cs_net_profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_net_profit) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cs_net_profit
  FROM catalog_sales
)
SELECT * FROM parsed
WHERE cs_sold_date_sk IS NOT NULL
  AND cs_ship_date_sk IS NOT NULL
  AND cs_bill_customer_sk IS NOT NULL
  AND cs_bill_cdemo_sk IS NOT NULL
  AND cs_bill_hdemo_sk IS NOT NULL
  AND cs_bill_addr_sk IS NOT NULL
  AND cs_ship_customer_sk IS NOT NULL
  AND cs_call_center_sk IS NOT NULL
  AND cs_catalog_page_sk IS NOT NULL
  AND cs_ship_mode_sk IS NOT NULL
  AND cs_warehouse_sk IS NOT NULL
  AND cs_item_sk IS NOT NULL
  AND cs_promo_sk IS NOT NULL
  AND cs_order_number IS NOT NULL
