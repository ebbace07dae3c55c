WITH lines AS (
  SELECT 'store' AS channel, ss_sold_date_sk AS sold_date_sk, ss_quantity AS quantity, ss_net_paid AS net_paid FROM silver_store_sales
  UNION ALL
  SELECT 'web', ws_sold_date_sk, ws_quantity, ws_net_paid FROM silver_web_sales
  UNION ALL
  SELECT 'catalog', cs_sold_date_sk, cs_quantity, cs_net_paid FROM silver_catalog_sales
)
SELECT channel, sold_date_sk, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(net_paid) AS DECIMAL(38,2)) AS net_paid
FROM lines GROUP BY channel, sold_date_sk
