WITH counts AS (
  SELECT 0 AS ord, 'store_sales' AS table_name, (SELECT COUNT(*) FROM store_sales) AS rows_read, (SELECT COUNT(*) FROM silver_store_sales) AS rows_written
  UNION ALL
  SELECT 1 AS ord, 'store_returns' AS table_name, (SELECT COUNT(*) FROM store_returns) AS rows_read, (SELECT COUNT(*) FROM silver_store_returns) AS rows_written
  UNION ALL
  SELECT 2 AS ord, 'web_sales' AS table_name, (SELECT COUNT(*) FROM web_sales) AS rows_read, (SELECT COUNT(*) FROM silver_web_sales) AS rows_written
  UNION ALL
  SELECT 3 AS ord, 'web_returns' AS table_name, (SELECT COUNT(*) FROM web_returns) AS rows_read, (SELECT COUNT(*) FROM silver_web_returns) AS rows_written
  UNION ALL
  SELECT 4 AS ord, 'catalog_sales' AS table_name, (SELECT COUNT(*) FROM catalog_sales) AS rows_read, (SELECT COUNT(*) FROM silver_catalog_sales) AS rows_written
  UNION ALL
  SELECT 5 AS ord, 'catalog_returns' AS table_name, (SELECT COUNT(*) FROM catalog_returns) AS rows_read, (SELECT COUNT(*) FROM silver_catalog_returns) AS rows_written
  UNION ALL
  SELECT 6 AS ord, 'customer' AS table_name, (SELECT COUNT(*) FROM customer_dim) AS rows_read, (SELECT COUNT(*) FROM silver_customer) AS rows_written
  UNION ALL
  SELECT 7 AS ord, 'item' AS table_name, (SELECT COUNT(*) FROM item) AS rows_read, (SELECT COUNT(*) FROM silver_item) AS rows_written
  UNION ALL
  SELECT 8 AS ord, 'date_dim' AS table_name, (SELECT COUNT(*) FROM date_dim) AS rows_read, (SELECT COUNT(*) FROM silver_date_dim) AS rows_written
  UNION ALL
  SELECT 9 AS ord, 'store' AS table_name, (SELECT COUNT(*) FROM store) AS rows_read, (SELECT COUNT(*) FROM silver_store) AS rows_written
  UNION ALL
  SELECT 10 AS ord, 'household_demographics' AS table_name, (SELECT COUNT(*) FROM household_demographics) AS rows_read, (SELECT COUNT(*) FROM silver_household_demographics) AS rows_written
  UNION ALL
  SELECT 11 AS ord, 'income_band' AS table_name, (SELECT COUNT(*) FROM income_band) AS rows_read, (SELECT COUNT(*) FROM silver_income_band) AS rows_written
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read,
       CAST(rows_read - rows_written AS BIGINT) AS rows_dropped, CAST(rows_written AS BIGINT) AS rows_written,
       rows_read = 0 AS skipped
FROM counts
