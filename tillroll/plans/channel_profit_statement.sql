WITH lines AS (
  SELECT 'store' AS channel, CAST(ss_store_sk AS VARCHAR) AS outlet_sk, COALESCE(CASE WHEN regexp_full_match(trim(ss_net_paid), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_paid) AS DECIMAL(18,2)) END, 0) AS sold,
         0 AS returned, COALESCE(CASE WHEN regexp_full_match(trim(ss_net_profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ss_net_profit) AS DECIMAL(18,2)) END, 0) AS profit
  FROM store_sales
  UNION ALL
  SELECT 'web' AS channel, CAST(ws_web_page_sk AS VARCHAR) AS outlet_sk, COALESCE(CASE WHEN regexp_full_match(trim(ws_net_paid), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_net_paid) AS DECIMAL(18,2)) END, 0) AS sold,
         0 AS returned, COALESCE(CASE WHEN regexp_full_match(trim(ws_net_profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_net_profit) AS DECIMAL(18,2)) END, 0) AS profit
  FROM web_sales
  UNION ALL
  SELECT 'catalog' AS channel, CAST(cs_call_center_sk AS VARCHAR) AS outlet_sk, COALESCE(CASE WHEN regexp_full_match(trim(cs_net_paid), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_net_paid) AS DECIMAL(18,2)) END, 0) AS sold,
         0 AS returned, COALESCE(CASE WHEN regexp_full_match(trim(cs_net_profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cs_net_profit) AS DECIMAL(18,2)) END, 0) AS profit
  FROM catalog_sales
  UNION ALL
  SELECT 'store', CAST(sr_store_sk AS VARCHAR), 0, COALESCE(CASE WHEN regexp_full_match(trim(sr_return_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_return_amt) AS DECIMAL(18,2)) END, 0),
         -COALESCE(CASE WHEN regexp_full_match(trim(sr_net_loss), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sr_net_loss) AS DECIMAL(18,2)) END, 0)
  FROM store_returns
  UNION ALL
  SELECT 'web', CAST(wr_web_page_sk AS VARCHAR), 0, COALESCE(CASE WHEN regexp_full_match(trim(wr_return_amt), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_return_amt) AS DECIMAL(18,2)) END, 0),
         -COALESCE(CASE WHEN regexp_full_match(trim(wr_net_loss), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(wr_net_loss) AS DECIMAL(18,2)) END, 0)
  FROM web_returns
  UNION ALL
  SELECT 'catalog', CAST(cr_call_center_sk AS VARCHAR), 0, COALESCE(CASE WHEN regexp_full_match(trim(cr_return_amount), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_return_amount) AS DECIMAL(18,2)) END, 0),
         -COALESCE(CASE WHEN regexp_full_match(trim(cr_net_loss), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cr_net_loss) AS DECIMAL(18,2)) END, 0)
  FROM catalog_returns
)
SELECT CASE GROUPING(channel, outlet_sk) WHEN 0 THEN 'outlet' WHEN 1 THEN 'channel' ELSE 'total' END AS level,
       channel, outlet_sk, CAST(SUM(sold) AS DECIMAL(38,2)) AS sales_amount,
       CAST(SUM(returned) AS DECIMAL(38,2)) AS returned_amount, CAST(SUM(profit) AS DECIMAL(38,2)) AS profit
FROM lines
GROUP BY GROUPING SETS ((channel, outlet_sk), (channel), ())
