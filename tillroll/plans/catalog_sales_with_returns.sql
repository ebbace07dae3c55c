WITH sold AS (
  SELECT cs_order_number AS number, cs_item_sk AS item_sk, SUM(cs_quantity) AS quantity, SUM(cs_net_paid) AS amount
  FROM silver_catalog_sales
  WHERE cs_order_number IS NOT NULL
  GROUP BY cs_order_number, cs_item_sk
),
returned AS (
  SELECT cr_order_number AS number, cr_item_sk AS item_sk, SUM(cr_return_quantity) AS quantity, SUM(cr_return_amount) AS amount
  FROM silver_catalog_returns
  GROUP BY cr_order_number, cr_item_sk
)
SELECT
  sold.number AS order_number,
  sold.item_sk,
  CAST(sold.quantity AS BIGINT) AS sold_quantity,
  CAST(sold.amount AS DECIMAL(38,2)) AS sold_amount,
  CAST(COALESCE(returned.quantity, 0) AS BIGINT) AS returned_quantity,
  CAST(COALESCE(returned.amount, 0) AS DECIMAL(38,2)) AS returned_amount
FROM sold
LEFT JOIN returned ON sold.number = returned.number AND sold.item_sk = returned.item_sk
