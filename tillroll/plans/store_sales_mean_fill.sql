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
    CASE WHEN regexp_full_match(trim(CAST(ss_quantity AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(CAST(ss_quantity AS VARCHAR)), '^[+-]?[0-9]+') AS INTEGER) END AS ss_quantity,
    CASE WHEN regexp_full_match(trim(ss_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_wholesale_cost) AS DECIMAL(18,2)) END AS ss_wholesale_cost,
    CASE WHEN regexp_full_match(trim(ss_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_list_price) AS DECIMAL(18,2)) END AS ss_list_price,
    CASE WHEN regexp_full_match(trim(ss_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_sales_price) AS DECIMAL(18,2)) END AS ss_sales_price,
    CASE WHEN regexp_full_match(trim(ss_ext_discount_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_discount_amt) AS DECIMAL(18,2)) END AS ss_ext_discount_amt,
    CASE WHEN regexp_full_match(trim(ss_ext_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_sales_price) AS DECIMAL(18,2)) END AS ss_ext_sales_price,
    CASE WHEN regexp_full_match(trim(ss_ext_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_wholesale_cost) AS DECIMAL(18,2)) END AS ss_ext_wholesale_cost,
    CASE WHEN regexp_full_match(trim(ss_ext_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_list_price) AS DECIMAL(18,2)) END AS ss_ext_list_price,
    CASE WHEN regexp_full_match(trim(ss_ext_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_tax) AS DECIMAL(18,2)) END AS ss_ext_tax,
    CASE WHEN regexp_full_match(trim(ss_coupon_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_coupon_amt) AS DECIMAL(18,2)) END AS ss_coupon_amt,
    CASE WHEN regexp_full_match(trim(ss_net_paid), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_paid) AS DECIMAL(18,2)) END AS ss_net_paid,
    CASE WHEN regexp_full_match(trim(ss_net_paid_inc_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_paid_inc_tax) AS DECIMAL(18,2)) END AS ss_net_paid_inc_tax,
    CASE WHEN regexp_full_match(trim(ss_net_profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_profit) AS DECIMAL(18,2)) END AS ss_net_profit
  FROM store_sales
),
means AS (
  SELECT
    CASE WHEN COUNT(ss_quantity) = 0 THEN 0 ELSE sign(SUM(ss_quantity)) * (abs(SUM(ss_quantity)) // COUNT(ss_quantity)) END AS m_ss_quantity,
    CASE WHEN COUNT(ss_wholesale_cost) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_wholesale_cost * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_wholesale_cost * 100) AS HUGEINT)) + COUNT(ss_wholesale_cost)) // (2 * COUNT(ss_wholesale_cost))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_wholesale_cost,
    CASE WHEN COUNT(ss_list_price) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_list_price * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_list_price * 100) AS HUGEINT)) + COUNT(ss_list_price)) // (2 * COUNT(ss_list_price))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_list_price,
    CASE WHEN COUNT(ss_sales_price) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_sales_price * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_sales_price * 100) AS HUGEINT)) + COUNT(ss_sales_price)) // (2 * COUNT(ss_sales_price))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_sales_price,
    CASE WHEN COUNT(ss_ext_discount_amt) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_ext_discount_amt * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_ext_discount_amt * 100) AS HUGEINT)) + COUNT(ss_ext_discount_amt)) // (2 * COUNT(ss_ext_discount_amt))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_ext_discount_amt,
    CASE WHEN COUNT(ss_ext_sales_price) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_ext_sales_price * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_ext_sales_price * 100) AS HUGEINT)) + COUNT(ss_ext_sales_price)) // (2 * COUNT(ss_ext_sales_price))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_ext_sales_price,
    CASE WHEN COUNT(ss_ext_wholesale_cost) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_ext_wholesale_cost * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_ext_wholesale_cost * 100) AS HUGEINT)) + COUNT(ss_ext_wholesale_cost)) // (2 * COUNT(ss_ext_wholesale_cost))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_ext_wholesale_cost,
    CASE WHEN COUNT(ss_ext_list_price) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_ext_list_price * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_ext_list_price * 100) AS HUGEINT)) + COUNT(ss_ext_list_price)) // (2 * COUNT(ss_ext_list_price))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_ext_list_price,
    CASE WHEN COUNT(ss_ext_tax) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_ext_tax * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_ext_tax * 100) AS HUGEINT)) + COUNT(ss_ext_tax)) // (2 * COUNT(ss_ext_tax))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_ext_tax,
    CASE WHEN COUNT(ss_coupon_amt) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_coupon_amt * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_coupon_amt * 100) AS HUGEINT)) + COUNT(ss_coupon_amt)) // (2 * COUNT(ss_coupon_amt))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_coupon_amt,
    CASE WHEN COUNT(ss_net_paid) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_net_paid * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_net_paid * 100) AS HUGEINT)) + COUNT(ss_net_paid)) // (2 * COUNT(ss_net_paid))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_net_paid,
    CASE WHEN COUNT(ss_net_paid_inc_tax) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_net_paid_inc_tax * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_net_paid_inc_tax * 100) AS HUGEINT)) + COUNT(ss_net_paid_inc_tax)) // (2 * COUNT(ss_net_paid_inc_tax))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_net_paid_inc_tax,
    CASE WHEN COUNT(ss_net_profit) = 0 THEN 0 ELSE CAST(CAST(sign(CAST(SUM(ss_net_profit * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(ss_net_profit * 100) AS HUGEINT)) + COUNT(ss_net_profit)) // (2 * COUNT(ss_net_profit))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS m_ss_net_profit
  FROM parsed
),
filled AS (
  SELECT
    ss_sold_date_sk,
    ss_item_sk,
    ss_customer_sk,
    ss_cdemo_sk,
    ss_hdemo_sk,
    ss_addr_sk,
    ss_store_sk,
    ss_promo_sk,
    ss_ticket_number,
    CAST(COALESCE(ss_quantity, m_ss_quantity) AS INTEGER) AS ss_quantity,
    CAST(COALESCE(ss_wholesale_cost, m_ss_wholesale_cost) AS DECIMAL(18,2)) AS ss_wholesale_cost,
    CAST(COALESCE(ss_list_price, m_ss_list_price) AS DECIMAL(18,2)) AS ss_list_price,
    CAST(COALESCE(ss_sales_price, m_ss_sales_price) AS DECIMAL(18,2)) AS ss_sales_price,
    CAST(COALESCE(ss_ext_discount_amt, m_ss_ext_discount_amt) AS DECIMAL(18,2)) AS ss_ext_discount_amt,
    CAST(COALESCE(ss_ext_sales_price, m_ss_ext_sales_price) AS DECIMAL(18,2)) AS ss_ext_sales_price,
    CAST(COALESCE(ss_ext_wholesale_cost, m_ss_ext_wholesale_cost) AS DECIMAL(18,2)) AS ss_ext_wholesale_cost,
    CAST(COALESCE(ss_ext_list_price, m_ss_ext_list_price) AS DECIMAL(18,2)) AS ss_ext_list_price,
    CAST(COALESCE(ss_ext_tax, m_ss_ext_tax) AS DECIMAL(18,2)) AS ss_ext_tax,
    CAST(COALESCE(ss_coupon_amt, m_ss_coupon_amt) AS DECIMAL(18,2)) AS ss_coupon_amt,
    CAST(COALESCE(ss_net_paid, m_ss_net_paid) AS DECIMAL(18,2)) AS ss_net_paid,
    CAST(COALESCE(ss_net_paid_inc_tax, m_ss_net_paid_inc_tax) AS DECIMAL(18,2)) AS ss_net_paid_inc_tax,
    CAST(COALESCE(ss_net_profit, m_ss_net_profit) AS DECIMAL(18,2)) AS ss_net_profit
  FROM parsed, means
)
SELECT * FROM filled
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
