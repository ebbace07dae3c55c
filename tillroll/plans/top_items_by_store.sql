WITH per AS (
  SELECT ss_store_sk, ss_item_sk, SUM(ss_net_paid) AS net_paid
  FROM silver_store_sales GROUP BY ss_store_sk, ss_item_sk
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ss_store_sk ORDER BY net_paid DESC, CAST(ss_item_sk AS BIGINT) ASC) AS rn
  FROM per
)
SELECT ss_store_sk AS store_sk, CAST(rn AS INTEGER) AS rank, ss_item_sk AS item_sk,
       CAST(net_paid AS DECIMAL(38,2)) AS net_paid
FROM ranked WHERE rn <= 10
