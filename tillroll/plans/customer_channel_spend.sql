WITH lines AS (
  SELECT ss_customer_sk AS customer_sk, 'store' AS channel, ss_net_paid AS net_paid FROM silver_store_sales
  UNION ALL SELECT ws_bill_customer_sk, 'web', ws_net_paid FROM silver_web_sales
  UNION ALL SELECT cs_bill_customer_sk, 'catalog', cs_net_paid FROM silver_catalog_sales
),
per AS (
  SELECT customer_sk,
         CAST(COALESCE(SUM(CASE WHEN channel = 'store' THEN net_paid END), 0) AS DECIMAL(38,2)) AS store_net_paid,
         CAST(COALESCE(SUM(CASE WHEN channel = 'web' THEN net_paid END), 0) AS DECIMAL(38,2)) AS web_net_paid,
         CAST(COALESCE(SUM(CASE WHEN channel = 'catalog' THEN net_paid END), 0) AS DECIMAL(38,2)) AS catalog_net_paid,
         CAST(COUNT(DISTINCT channel) AS INTEGER) AS channels
  FROM lines GROUP BY customer_sk
)
SELECT customer_sk, store_net_paid, web_net_paid, catalog_net_paid,
       CAST(store_net_paid + web_net_paid + catalog_net_paid AS DECIMAL(38,2)) AS total_net_paid, channels
FROM per
