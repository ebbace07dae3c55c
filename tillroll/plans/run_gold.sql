SELECT 'sales' AS extract_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM silver_store_sales
UNION ALL
SELECT 'returns' AS extract_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM silver_store_returns
UNION ALL
SELECT 'web_sales' AS extract_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM silver_web_sales
UNION ALL
SELECT 'web_returns' AS extract_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM silver_web_returns
UNION ALL
SELECT 'catalog_sales' AS extract_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM silver_catalog_sales
UNION ALL
SELECT 'catalog_returns' AS extract_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM silver_catalog_returns
