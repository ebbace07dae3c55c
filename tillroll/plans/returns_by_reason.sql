WITH r AS (
  SELECT 'store' AS channel, sr_reason_sk AS reason_sk, sr_return_quantity AS q, sr_return_amt AS amount, sr_net_loss AS net_loss FROM silver_store_returns
  UNION ALL SELECT 'web', wr_reason_sk, wr_return_quantity, wr_return_amt, wr_net_loss FROM silver_web_returns
  UNION ALL SELECT 'catalog', cr_reason_sk, cr_return_quantity, cr_return_amount, cr_net_loss FROM silver_catalog_returns
)
SELECT channel, reason_sk, CAST(COUNT(*) AS BIGINT) AS returns, CAST(SUM(q) AS BIGINT) AS return_quantity,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS return_amount, CAST(SUM(net_loss) AS DECIMAL(38,2)) AS net_loss
FROM r GROUP BY channel, reason_sk
