WITH p AS (
  SELECT *,
    COALESCE(CASE WHEN regexp_full_match(trim(CAST(ss_quantity AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(CAST(ss_quantity AS VARCHAR)), '^[+-]?[0-9]+') AS INTEGER) END, 0) AS p_ss_quantity,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_wholesale_cost) AS DECIMAL(18,2)) END, 0) AS p_ss_wholesale_cost,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_list_price) AS DECIMAL(18,2)) END, 0) AS p_ss_list_price,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_sales_price) AS DECIMAL(18,2)) END, 0) AS p_ss_sales_price,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_discount_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_discount_amt) AS DECIMAL(18,2)) END, 0) AS p_ss_ext_discount_amt,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_sales_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_sales_price) AS DECIMAL(18,2)) END, 0) AS p_ss_ext_sales_price,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_wholesale_cost) AS DECIMAL(18,2)) END, 0) AS p_ss_ext_wholesale_cost,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_list_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_list_price) AS DECIMAL(18,2)) END, 0) AS p_ss_ext_list_price,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_ext_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_ext_tax) AS DECIMAL(18,2)) END, 0) AS p_ss_ext_tax,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_coupon_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_coupon_amt) AS DECIMAL(18,2)) END, 0) AS p_ss_coupon_amt,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_net_paid), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_paid) AS DECIMAL(18,2)) END, 0) AS p_ss_net_paid,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_net_paid_inc_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_paid_inc_tax) AS DECIMAL(18,2)) END, 0) AS p_ss_net_paid_inc_tax,
    COALESCE(CASE WHEN regexp_full_match(trim(ss_net_profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_profit) AS DECIMAL(18,2)) END, 0) AS p_ss_net_profit
  FROM store_sales
),
r AS (
  SELECT *, CASE
    WHEN ss_sold_date_sk IS NULL OR ss_item_sk IS NULL OR ss_customer_sk IS NULL OR ss_cdemo_sk IS NULL OR ss_hdemo_sk IS NULL OR ss_addr_sk IS NULL OR ss_store_sk IS NULL OR ss_promo_sk IS NULL THEN 'missing_key'
    WHEN p_ss_quantity < 0 OR p_ss_wholesale_cost < 0 OR p_ss_list_price < 0 OR p_ss_sales_price < 0 OR p_ss_ext_discount_amt < 0 OR p_ss_ext_sales_price < 0 OR p_ss_ext_wholesale_cost < 0 OR p_ss_ext_list_price < 0 OR p_ss_ext_tax < 0 OR p_ss_coupon_amt < 0 OR p_ss_net_profit < 0 THEN 'negative_value'
  END AS reject_reason
  FROM p
)
SELECT ss_sold_date_sk, ss_sold_time_sk, ss_item_sk, ss_customer_sk, ss_cdemo_sk, ss_hdemo_sk, ss_addr_sk, ss_store_sk, ss_promo_sk, ss_ticket_number, ss_quantity, ss_wholesale_cost, ss_list_price, ss_sales_price, ss_ext_discount_amt, ss_ext_sales_price, ss_ext_wholesale_cost, ss_ext_list_price, ss_ext_tax, ss_coupon_amt, ss_net_paid, ss_net_paid_inc_tax, ss_net_profit, reject_reason
FROM r WHERE reject_reason IS NOT NULL
