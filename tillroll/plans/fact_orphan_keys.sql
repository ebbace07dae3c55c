WITH checks AS (
  SELECT 'store_sales' AS table_name, 'ss_sold_date_sk' AS column_name, 'date_dim' AS dimension, CAST(ss_sold_date_sk AS BIGINT) AS key FROM store_sales
  UNION ALL
  SELECT 'store_sales' AS table_name, 'ss_item_sk' AS column_name, 'item' AS dimension, CAST(ss_item_sk AS BIGINT) AS key FROM store_sales
  UNION ALL
  SELECT 'store_sales' AS table_name, 'ss_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(ss_customer_sk AS BIGINT) AS key FROM store_sales
  UNION ALL
  SELECT 'store_sales' AS table_name, 'ss_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(ss_hdemo_sk AS BIGINT) AS key FROM store_sales
  UNION ALL
  SELECT 'store_sales' AS table_name, 'ss_store_sk' AS column_name, 'store' AS dimension, CAST(ss_store_sk AS BIGINT) AS key FROM store_sales
  UNION ALL
  SELECT 'store_returns' AS table_name, 'sr_returned_date_sk' AS column_name, 'date_dim' AS dimension, CAST(sr_returned_date_sk AS BIGINT) AS key FROM store_returns
  UNION ALL
  SELECT 'store_returns' AS table_name, 'sr_item_sk' AS column_name, 'item' AS dimension, CAST(sr_item_sk AS BIGINT) AS key FROM store_returns
  UNION ALL
  SELECT 'store_returns' AS table_name, 'sr_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(sr_customer_sk AS BIGINT) AS key FROM store_returns
  UNION ALL
  SELECT 'store_returns' AS table_name, 'sr_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(sr_hdemo_sk AS BIGINT) AS key FROM store_returns
  UNION ALL
  SELECT 'store_returns' AS table_name, 'sr_store_sk' AS column_name, 'store' AS dimension, CAST(sr_store_sk AS BIGINT) AS key FROM store_returns
  UNION ALL
  SELECT 'web_sales' AS table_name, 'ws_sold_date_sk' AS column_name, 'date_dim' AS dimension, CAST(ws_sold_date_sk AS BIGINT) AS key FROM web_sales
  UNION ALL
  SELECT 'web_sales' AS table_name, 'ws_ship_date_sk' AS column_name, 'date_dim' AS dimension, CAST(ws_ship_date_sk AS BIGINT) AS key FROM web_sales
  UNION ALL
  SELECT 'web_sales' AS table_name, 'ws_item_sk' AS column_name, 'item' AS dimension, CAST(ws_item_sk AS BIGINT) AS key FROM web_sales
  UNION ALL
  SELECT 'web_sales' AS table_name, 'ws_bill_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(ws_bill_customer_sk AS BIGINT) AS key FROM web_sales
  UNION ALL
  SELECT 'web_sales' AS table_name, 'ws_bill_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(ws_bill_hdemo_sk AS BIGINT) AS key FROM web_sales
  UNION ALL
  SELECT 'web_sales' AS table_name, 'ws_ship_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(ws_ship_customer_sk AS BIGINT) AS key FROM web_sales
  UNION ALL
  SELECT 'web_sales' AS table_name, 'ws_ship_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(ws_ship_hdemo_sk AS BIGINT) AS key FROM web_sales
  UNION ALL
  SELECT 'web_returns' AS table_name, 'wr_returned_date_sk' AS column_name, 'date_dim' AS dimension, CAST(wr_returned_date_sk AS BIGINT) AS key FROM web_returns
  UNION ALL
  SELECT 'web_returns' AS table_name, 'wr_item_sk' AS column_name, 'item' AS dimension, CAST(wr_item_sk AS BIGINT) AS key FROM web_returns
  UNION ALL
  SELECT 'web_returns' AS table_name, 'wr_refunded_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(wr_refunded_customer_sk AS BIGINT) AS key FROM web_returns
  UNION ALL
  SELECT 'web_returns' AS table_name, 'wr_refunded_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(wr_refunded_hdemo_sk AS BIGINT) AS key FROM web_returns
  UNION ALL
  SELECT 'web_returns' AS table_name, 'wr_returning_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(wr_returning_customer_sk AS BIGINT) AS key FROM web_returns
  UNION ALL
  SELECT 'web_returns' AS table_name, 'wr_returning_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(wr_returning_hdemo_sk AS BIGINT) AS key FROM web_returns
  UNION ALL
  SELECT 'catalog_sales' AS table_name, 'cs_sold_date_sk' AS column_name, 'date_dim' AS dimension, CAST(cs_sold_date_sk AS BIGINT) AS key FROM catalog_sales
  UNION ALL
  SELECT 'catalog_sales' AS table_name, 'cs_ship_date_sk' AS column_name, 'date_dim' AS dimension, CAST(cs_ship_date_sk AS BIGINT) AS key FROM catalog_sales
  UNION ALL
  SELECT 'catalog_sales' AS table_name, 'cs_bill_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(cs_bill_customer_sk AS BIGINT) AS key FROM catalog_sales
  UNION ALL
  SELECT 'catalog_sales' AS table_name, 'cs_bill_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(cs_bill_hdemo_sk AS BIGINT) AS key FROM catalog_sales
  UNION ALL
  SELECT 'catalog_sales' AS table_name, 'cs_ship_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(cs_ship_customer_sk AS BIGINT) AS key FROM catalog_sales
  UNION ALL
  SELECT 'catalog_sales' AS table_name, 'cs_ship_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(cs_ship_hdemo_sk AS BIGINT) AS key FROM catalog_sales
  UNION ALL
  SELECT 'catalog_sales' AS table_name, 'cs_item_sk' AS column_name, 'item' AS dimension, CAST(cs_item_sk AS BIGINT) AS key FROM catalog_sales
  UNION ALL
  SELECT 'catalog_returns' AS table_name, 'cr_returned_date_sk' AS column_name, 'date_dim' AS dimension, CAST(cr_returned_date_sk AS BIGINT) AS key FROM catalog_returns
  UNION ALL
  SELECT 'catalog_returns' AS table_name, 'cr_item_sk' AS column_name, 'item' AS dimension, CAST(cr_item_sk AS BIGINT) AS key FROM catalog_returns
  UNION ALL
  SELECT 'catalog_returns' AS table_name, 'cr_refunded_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(cr_refunded_customer_sk AS BIGINT) AS key FROM catalog_returns
  UNION ALL
  SELECT 'catalog_returns' AS table_name, 'cr_refunded_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(cr_refunded_hdemo_sk AS BIGINT) AS key FROM catalog_returns
  UNION ALL
  SELECT 'catalog_returns' AS table_name, 'cr_returning_customer_sk' AS column_name, 'customer_dim' AS dimension, CAST(cr_returning_customer_sk AS BIGINT) AS key FROM catalog_returns
  UNION ALL
  SELECT 'catalog_returns' AS table_name, 'cr_returning_hdemo_sk' AS column_name, 'household_demographics' AS dimension, CAST(cr_returning_hdemo_sk AS BIGINT) AS key FROM catalog_returns
),
known AS (
  SELECT DISTINCT 'date_dim' AS dimension, CAST(d_date_sk AS BIGINT) AS key FROM date_dim WHERE d_date_sk IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'item' AS dimension, CAST(i_item_sk AS BIGINT) AS key FROM item WHERE i_item_sk IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'customer_dim' AS dimension, CAST(c_customer_sk AS BIGINT) AS key FROM customer_dim WHERE c_customer_sk IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'household_demographics' AS dimension, CAST(hd_demo_sk AS BIGINT) AS key FROM household_demographics WHERE hd_demo_sk IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'store' AS dimension, CAST(s_store_sk AS BIGINT) AS key FROM store WHERE s_store_sk IS NOT NULL
)
SELECT c.table_name, c.column_name, c.dimension,
  CAST(COUNT(c.key) AS BIGINT) AS rows_checked,
  CAST(COUNT(*) FILTER (WHERE c.key IS NOT NULL AND k.key IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.key) FILTER (WHERE c.key IS NOT NULL AND k.key IS NULL) AS BIGINT) AS orphan_keys
FROM checks c LEFT JOIN known k ON c.dimension = k.dimension AND c.key = k.key
GROUP BY c.table_name, c.column_name, c.dimension
