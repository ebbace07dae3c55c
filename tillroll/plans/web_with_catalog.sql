WITH web AS (
  SELECT ws_bill_customer_sk AS customer_sk, ws_item_sk AS item_sk, SUM(ws_quantity) AS quantity, SUM(ws_net_paid) AS net_paid
  FROM silver_web_sales GROUP BY 1, 2
),
catalog AS (
  SELECT cs_bill_customer_sk AS customer_sk, cs_item_sk AS item_sk, SUM(cs_quantity) AS quantity, SUM(cs_net_paid) AS net_paid
  FROM silver_catalog_sales GROUP BY 1, 2
)
SELECT
  COALESCE(web.customer_sk, catalog.customer_sk) AS customer_sk,
  COALESCE(web.item_sk, catalog.item_sk) AS item_sk,
  CAST(COALESCE(web.quantity, 0) AS BIGINT) AS web_quantity,
  CAST(COALESCE(web.net_paid, 0) AS DECIMAL(38,2)) AS web_net_paid,
  CAST(COALESCE(catalog.quantity, 0) AS BIGINT) AS catalog_quantity,
  CAST(COALESCE(catalog.net_paid, 0) AS DECIMAL(38,2)) AS catalog_net_paid
FROM web
FULL OUTER JOIN catalog ON web.customer_sk IS NOT DISTINCT FROM catalog.customer_sk
                       AND web.item_sk IS NOT DISTINCT FROM catalog.item_sk
