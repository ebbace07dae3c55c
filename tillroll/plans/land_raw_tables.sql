SELECT 'store_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM store_sales
UNION ALL
SELECT 'store_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM store_returns
UNION ALL
SELECT 'web_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM web_sales
UNION ALL
SELECT 'web_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM web_returns
UNION ALL
SELECT 'catalog_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM catalog_sales
UNION ALL
SELECT 'catalog_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM catalog_returns
UNION ALL
SELECT 'customer_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM customer_dim
UNION ALL
SELECT 'item' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM item
UNION ALL
SELECT 'date_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM date_dim
UNION ALL
SELECT 'store' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM store
UNION ALL
SELECT 'household_demographics' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM household_demographics
UNION ALL
SELECT 'income_band' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(CASE WHEN COUNT(*) > 1000000 THEN 5 WHEN COUNT(*) > 200000 THEN 3 ELSE 1 END AS INTEGER) AS files
FROM income_band
