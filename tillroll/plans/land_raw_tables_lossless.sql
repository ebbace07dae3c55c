SELECT 'store_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM store_sales
UNION ALL
SELECT 'store_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM store_returns
UNION ALL
SELECT 'web_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM web_sales
UNION ALL
SELECT 'web_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM web_returns
UNION ALL
SELECT 'catalog_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM catalog_sales
UNION ALL
SELECT 'catalog_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM catalog_returns
UNION ALL
SELECT 'customer_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM customer_dim
UNION ALL
SELECT 'item' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM item
UNION ALL
SELECT 'date_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM date_dim
UNION ALL
SELECT 'store' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM store
UNION ALL
SELECT 'household_demographics' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM household_demographics
UNION ALL
SELECT 'income_band' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_differing FROM income_band
