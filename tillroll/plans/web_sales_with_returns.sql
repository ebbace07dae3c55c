WITH sold AS (
  SELECT ws_order_number AS number, ws_item_sk AS item_sk, SUM(ws_quantity) AS quantity, SUM(ws_net_paid) AS amount
  FROM silver_web_sales
  WHERE ws_order_number IS NOT NULL
  GROUP BY ws_order_number, ws_item_sk
),
returned AS (
  SELECT wr_order_number AS number, wr_item_sk AS item_sk, SUM(wr_return_quantity) AS quantity, SUM(wr_return_amt) AS amount
  FROM silver_web_returns
  GROUP BY wr_order_number, wr_item_sk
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
