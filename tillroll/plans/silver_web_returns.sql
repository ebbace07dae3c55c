WITH parsed AS (
  SELECT
    CAST(wr_returned_date_sk AS VARCHAR) AS wr_returned_date_sk,
    CAST(wr_item_sk AS VARCHAR) AS wr_item_sk,
    CAST(wr_refunded_customer_sk AS VARCHAR) AS wr_refunded_customer_sk,
    CAST(wr_refunded_cdemo_sk AS VARCHAR) AS wr_refunded_cdemo_sk,
    CAST(wr_refunded_hdemo_sk AS VARCHAR) AS wr_refunded_hdemo_sk,
    CAST(wr_refunded_addr_sk AS VARCHAR) AS wr_refunded_addr_sk,
    CAST(wr_returning_customer_sk AS VARCHAR) AS wr_returning_customer_sk,
    CAST(wr_returning_cdemo_sk AS VARCHAR) AS wr_returning_cdemo_sk,
    CAST(wr_returning_hdemo_sk AS VARCHAR) AS wr_returning_hdemo_sk,
    CAST(wr_returning_addr_sk AS VARCHAR) AS wr_returning_addr_sk,
    CAST(wr_web_page_sk AS VARCHAR) AS wr_web_page_sk,
    CAST(wr_reason_sk AS VARCHAR) AS wr_reason_sk,
    CAST(wr_order_number AS VARCHAR) AS wr_order_number,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(CAST(wr_return_quantity AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(CAST(wr_return_quantity AS VARCHAR)), '^[+-]?[0-9]+') AS INTEGER) END, 0) AS INTEGER) AS wr_return_quantity,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(wr_return_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_return_amt) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS wr_return_amt,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(wr_return_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_return_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS wr_return_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(wr_return_amt_inc_tax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_return_amt_inc_tax) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS wr_return_amt_inc_tax,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(wr_fee), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_fee) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS wr_fee,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(wr_return_ship_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_return_ship_cost) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS wr_return_ship_cost,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(wr_refunded_cash), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_refunded_cash) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS wr_refunded_cash,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(wr_reversed_charge), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_reversed_charge) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS wr_reversed_charge,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(wr_account_credit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_account_credit) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS wr_account_credit,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(wr_net_loss), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_net_loss) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS wr_net_loss
  FROM web_returns
)
SELECT * FROM parsed
WHERE wr_return_quantity >= 0
  AND wr_return_amt >= 0
  AND wr_return_tax >= 0
  AND wr_return_amt_inc_tax >= 0
  AND wr_fee >= 0
  AND wr_return_ship_cost >= 0
  AND wr_refunded_cash >= 0
  AND wr_reversed_charge >= 0
  AND wr_account_credit >= 0
  AND wr_net_loss >= 0
  AND wr_returned_date_sk IS NOT NULL
  AND wr_item_sk IS NOT NULL
  AND wr_refunded_cdemo_sk IS NOT NULL
  AND wr_refunded_hdemo_sk IS NOT NULL
  AND wr_refunded_addr_sk IS NOT NULL
  AND wr_web_page_sk IS NOT NULL
  AND wr_reason_sk IS NOT NULL
