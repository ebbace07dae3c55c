WITH moves AS (
  SELECT ss_item_sk AS item_sk, ss_quantity AS sold, 0 AS returned FROM silver_store_sales
  UNION ALL SELECT ws_item_sk, ws_quantity, 0 FROM silver_web_sales
  UNION ALL SELECT cs_item_sk, cs_quantity, 0 FROM silver_catalog_sales
  UNION ALL SELECT sr_item_sk, 0, sr_return_quantity FROM silver_store_returns
  UNION ALL SELECT wr_item_sk, 0, wr_return_quantity FROM silver_web_returns
  UNION ALL SELECT cr_item_sk, 0, cr_return_quantity FROM silver_catalog_returns
),
totals AS (
  SELECT item_sk, CAST(SUM(sold) AS BIGINT) AS sold_quantity, CAST(SUM(returned) AS BIGINT) AS returned_quantity
  FROM moves GROUP BY item_sk
)
SELECT item_sk, sold_quantity, returned_quantity,
       CASE WHEN sold_quantity <> 0 THEN CAST(returned_quantity AS DOUBLE) / sold_quantity END AS return_rate
FROM totals
