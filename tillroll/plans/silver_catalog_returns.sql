WITH parsed AS (
  SELECT
    CAST(cr_returned_date_sk AS VARCHAR) AS cr_returned_date_sk,
    CAST(cr_item_sk AS VARCHAR) AS cr_item_sk,
    CAST(cr_refunded_customer_sk AS VARCHAR) AS cr_refunded_customer_sk,
    CAST(cr_refunded_cdemo_sk AS VARCHAR) AS cr_refunded_cdemo_sk,
    CAST(cr_refunded_hdemo_sk AS VARCHAR) AS cr_refunded_hdemo_sk,
    CAST(cr_refunded_addr_sk AS VARCHAR) AS cr_refunded_addr_sk,
    CAST(cr_returning_customer_sk AS VARCHAR) AS cr_returning_customer_sk,
    CAST(cr_returning_cdemo_sk AS VARCHAR) AS cr_returning_cdemo_sk,
    CAST(cr_returning_hdemo_sk AS VARCHAR) AS cr_returning_hdemo_sk,
    CAST(cr_returning_addr_sk AS VARCHAR) AS cr_returning_addr_sk,
    CAST(cr_call_center_sk AS VARCHAR) AS cr_call_center_sk,
    CAST(cr_catalog_page_sk AS VARCHAR) AS cr_catalog_page_sk,
    CAST(cr_ship_mode_sk AS VARCHAR) AS cr_ship_mode_sk,
    CAST(cr_warehouse_sk AS VARCHAR) AS cr_warehouse_sk,
    CAST(cr_reason_sk AS VARCHAR) AS cr_reason_sk,
    CAST(cr_order_number AS VARCHAR) AS cr_order_number,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(CAST(cr_return_quantity AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(CAST(cr_return_quantity AS VARCHAR)), '^[+-]?[0-9]+') AS INTEGER) END, 0) AS INTEGER) AS cr_return_quantity,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cr_return_amount), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_return_amount) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cr_return_amount,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cr_return_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_return_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cr_return_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cr_return_amt_inc_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_return_amt_inc_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cr_return_amt_inc_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cr_fee), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_fee) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cr_fee,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cr_return_ship_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_return_ship_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cr_return_ship_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cr_refunded_cash), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_refunded_cash) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cr_refunded_cash,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cr_reversed_charge), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_reversed_charge) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cr_reversed_charge,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cr_store_credit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_store_credit) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cr_store_credit,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(cr_net_loss), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_net_loss) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS cr_net_loss
  FROM catalog_returns
)
SELECT * FROM parsed
WHERE cr_returned_date_sk IS NOT NULL
  AND cr_item_sk IS NOT NULL
  AND cr_refunded_customer_sk IS NOT NULL
  AND cr_refunded_cdemo_sk IS NOT NULL
  AND cr_refunded_hdemo_sk IS NOT NULL
  AND cr_refunded_addr_sk IS NOT NULL
  AND cr_call_center_sk IS NOT NULL
  AND cr_catalog_page_sk IS NOT NULL
  AND cr_ship_mode_sk IS NOT NULL
  AND cr_warehouse_sk IS NOT NULL
  AND cr_reason_sk IS NOT NULL
