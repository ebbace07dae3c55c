SELECT 'store_sales' AS table_name, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT *, COUNT(*) AS copies FROM store_sales GROUP BY ALL)
UNION ALL
SELECT 'store_returns' AS table_name, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT *, COUNT(*) AS copies FROM store_returns GROUP BY ALL)
UNION ALL
SELECT 'web_sales' AS table_name, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT *, COUNT(*) AS copies FROM web_sales GROUP BY ALL)
UNION ALL
SELECT 'web_returns' AS table_name, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT *, COUNT(*) AS copies FROM web_returns GROUP BY ALL)
UNION ALL
SELECT 'catalog_sales' AS table_name, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT *, COUNT(*) AS copies FROM catalog_sales GROUP BY ALL)
UNION ALL
SELECT 'catalog_returns' AS table_name, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM (SELECT *, COUNT(*) AS copies FROM catalog_returns GROUP BY ALL)
