WITH parsed AS (
  SELECT
    CAST(sr_returned_date_sk AS VARCHAR) AS sr_returned_date_sk,
    CAST(sr_item_sk AS VARCHAR) AS sr_item_sk,
    CAST(sr_customer_sk AS VARCHAR) AS sr_customer_sk,
    CAST(sr_cdemo_sk AS VARCHAR) AS sr_cdemo_sk,
    CAST(sr_hdemo_sk AS VARCHAR) AS sr_hdemo_sk,
    CAST(sr_addr_sk AS VARCHAR) AS sr_addr_sk,
    CAST(sr_store_sk AS VARCHAR) AS sr_store_sk,
    CAST(sr_reason_sk AS VARCHAR) AS sr_reason_sk,
    CAST(sr_ticket_number AS VARCHAR) AS sr_ticket_number,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(CAST(sr_return_quantity AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(CAST(sr_return_quantity AS VARCHAR)), '^[+-]?[0-9]+') AS INTEGER) END, 0) AS INTEGER) AS sr_return_quantity,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(sr_return_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_return_amt) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS sr_return_amt,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(sr_return_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_return_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS sr_return_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(sr_return_amt_inc_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_return_amt_inc_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS sr_return_amt_inc_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(sr_fee), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_fee) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS sr_fee,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(sr_return_ship_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_return_ship_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS sr_return_ship_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(sr_refunded_cash), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_refunded_cash) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS sr_refunded_cash,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(sr_reversed_charge), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_reversed_charge) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS sr_reversed_charge,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(sr_store_credit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_store_credit) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS sr_store_credit,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(sr_net_loss), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_net_loss) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS sr_net_loss
  FROM store_returns
)
SELECT * FROM parsed
WHERE sr_return_quantity >= 0
  AND sr_return_amt >= 0
  AND sr_return_tax >= 0
  AND sr_return_amt_inc_tax >= 0
  AND sr_fee >= 0
  AND sr_return_ship_cost >= 0
  AND sr_refunded_cash >= 0
  AND sr_reversed_charge >= 0
  AND sr_store_credit >= 0
  AND sr_net_loss >= 0
  AND sr_returned_date_sk IS NOT NULL
  AND sr_item_sk IS NOT NULL
  AND sr_customer_sk IS NOT NULL
  AND sr_cdemo_sk IS NOT NULL
  AND sr_hdemo_sk IS NOT NULL
  AND sr_addr_sk IS NOT NULL
  AND sr_store_sk IS NOT NULL
  AND sr_reason_sk IS NOT NULL
