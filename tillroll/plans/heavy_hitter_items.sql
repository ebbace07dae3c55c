WITH n AS (SELECT COUNT(*) AS total FROM silver_store_sales),
counts AS (SELECT ss_item_sk AS item_sk, COUNT(*) AS lines FROM silver_store_sales GROUP BY ss_item_sk)
SELECT item_sk, CAST(lines AS BIGINT) AS lines_estimate, CAST(lines AS DOUBLE) / n.total AS share_estimate
FROM counts, n
WHERE lines * 100 >= n.total
