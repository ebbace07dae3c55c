WITH parsed AS (
  SELECT
    CAST(ss_sold_date_sk AS VARCHAR) AS ss_sold_date_sk,
    CAST(ss_item_sk AS VARCHAR) AS ss_item_sk,
    CAST(ss_customer_sk AS VARCHAR) AS ss_customer_sk,
    CAST(ss_cdemo_sk AS VARCHAR) AS ss_cdemo_sk,
    CAST(ss_hdemo_sk AS VARCHAR) AS ss_hdemo_sk,
    CAST(ss_addr_sk AS VARCHAR) AS ss_addr_sk,
    CAST(ss_store_sk AS VARCHAR) AS ss_store_sk,
    CAST(ss_promo_sk AS VARCHAR) AS ss_promo_sk,
    CAST(ss_ticket_number AS VARCHAR) AS ss_ticket_number,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(CAST(ss_quantity AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(CAST(ss_quantity AS VARCHAR)), '^[+-]?[0-9]+') AS INTEGER) END, 0) AS INTEGER) AS ss_quantity,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_wholesale_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_wholesale_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_list_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_list_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_sales_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_sales_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_discount_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_discount_amt) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_ext_discount_amt,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_sales_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_ext_sales_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_wholesale_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_ext_wholesale_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_list_price) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_ext_list_price,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_ext_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_coupon_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_coupon_amt) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_coupon_amt,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_net_paid), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_paid) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_net_paid,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_net_paid_inc_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_paid_inc_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_net_paid_inc_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(ss_net_profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_profit) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS ss_net_profit
  FROM store_sales
)
SELECT * FROM parsed
WHERE ss_quantity >= 0
  AND ss_wholesale_cost >= 0
  AND ss_list_price >= 0
  AND ss_sales_price >= 0
  AND ss_ext_discount_amt >= 0
  AND ss_ext_sales_price >= 0
  AND ss_ext_wholesale_cost >= 0
  AND ss_ext_list_price >= 0
  AND ss_ext_tax >= 0
  AND ss_coupon_amt >= 0
  AND ss_net_profit >= 0
  AND ss_sold_date_sk IS NOT NULL
  AND ss_item_sk IS NOT NULL
  AND ss_customer_sk IS NOT NULL
  AND ss_cdemo_sk IS NOT NULL
  AND ss_hdemo_sk IS NOT NULL
  AND ss_addr_sk IS NOT NULL
  AND ss_store_sk IS NOT NULL
  AND ss_promo_sk IS NOT NULL
