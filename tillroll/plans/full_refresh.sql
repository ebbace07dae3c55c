SELECT 'land' AS layer, 'store_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM store_sales
UNION ALL
SELECT 'land' AS layer, 'store_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM store_returns
UNION ALL
SELECT 'land' AS layer, 'web_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM web_sales
UNION ALL
SELECT 'land' AS layer, 'web_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM web_returns
UNION ALL
SELECT 'land' AS layer, 'catalog_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM catalog_sales
UNION ALL
SELECT 'land' AS layer, 'catalog_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM catalog_returns
UNION ALL
SELECT 'land' AS layer, 'customer_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM customer_dim
UNION ALL
SELECT 'land' AS layer, 'item' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM item
UNION ALL
SELECT 'land' AS layer, 'date_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM date_dim
UNION ALL
SELECT 'land' AS layer, 'store' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM store
UNION ALL
SELECT 'land' AS layer, 'household_demographics' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM household_demographics
UNION ALL
SELECT 'land' AS layer, 'income_band' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS rows_out FROM income_band
UNION ALL
SELECT 'silver', 'store_sales', (SELECT CAST(COUNT(*) AS BIGINT) FROM store_sales), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_store_sales)
UNION ALL
SELECT 'silver', 'store_returns', (SELECT CAST(COUNT(*) AS BIGINT) FROM store_returns), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_store_returns)
UNION ALL
SELECT 'silver', 'web_sales', (SELECT CAST(COUNT(*) AS BIGINT) FROM web_sales), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_web_sales)
UNION ALL
SELECT 'silver', 'web_returns', (SELECT CAST(COUNT(*) AS BIGINT) FROM web_returns), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_web_returns)
UNION ALL
SELECT 'silver', 'catalog_sales', (SELECT CAST(COUNT(*) AS BIGINT) FROM catalog_sales), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_catalog_sales)
UNION ALL
SELECT 'silver', 'catalog_returns', (SELECT CAST(COUNT(*) AS BIGINT) FROM catalog_returns), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_catalog_returns)
UNION ALL
SELECT 'silver', 'customer', (SELECT CAST(COUNT(*) AS BIGINT) FROM customer_dim), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_customer)
UNION ALL
SELECT 'silver', 'item', (SELECT CAST(COUNT(*) AS BIGINT) FROM item), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_item)
UNION ALL
SELECT 'silver', 'date_dim', (SELECT CAST(COUNT(*) AS BIGINT) FROM date_dim), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_date_dim)
UNION ALL
SELECT 'silver', 'store', (SELECT CAST(COUNT(*) AS BIGINT) FROM store), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_store)
UNION ALL
SELECT 'silver', 'household_demographics', (SELECT CAST(COUNT(*) AS BIGINT) FROM household_demographics), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_household_demographics)
UNION ALL
SELECT 'silver', 'income_band', (SELECT CAST(COUNT(*) AS BIGINT) FROM income_band), (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_income_band)
UNION ALL
SELECT 'gold', 'sales', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM silver_store_sales
UNION ALL
SELECT 'gold', 'returns', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM silver_store_returns
UNION ALL
SELECT 'gold', 'web_sales', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM silver_web_sales
UNION ALL
SELECT 'gold', 'web_returns', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM silver_web_returns
UNION ALL
SELECT 'gold', 'catalog_sales', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM silver_catalog_sales
UNION ALL
SELECT 'gold', 'catalog_returns', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM silver_catalog_returns
