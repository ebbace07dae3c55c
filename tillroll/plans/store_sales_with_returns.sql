WITH sold AS (
  SELECT ss_ticket_number AS number, ss_item_sk AS item_sk, SUM(ss_quantity) AS quantity, SUM(ss_net_paid) AS amount
  FROM silver_store_sales
  WHERE ss_ticket_number IS NOT NULL
  GROUP BY ss_ticket_number, ss_item_sk
),
returned AS (
  SELECT sr_ticket_number AS number, sr_item_sk AS item_sk, SUM(sr_return_quantity) AS quantity, SUM(sr_return_amt) AS amount
  FROM silver_store_returns
  GROUP BY sr_ticket_number, sr_item_sk
)
SELECT
  sold.number AS ticket_number,
  sold.item_sk,
  CAST(sold.quantity AS BIGINT) AS sold_quantity,
  CAST(sold.amount AS DECIMAL(38,2)) AS sold_amount,
  CAST(COALESCE(returned.quantity, 0) AS BIGINT) AS returned_quantity,
  CAST(COALESCE(returned.amount, 0) AS DECIMAL(38,2)) AS returned_amount
FROM sold
LEFT JOIN returned ON sold.number = returned.number AND sold.item_sk = returned.item_sk
