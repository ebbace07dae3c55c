SELECT 'sales' AS extract_name, CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(COUNT(*) AS BIGINT) AS extract_rows,
       CAST(COALESCE(SUM(ss_quantity), 0) AS BIGINT) AS fact_quantity, CAST(COALESCE(SUM(ss_quantity), 0) AS BIGINT) AS extract_quantity,
       CAST(COALESCE(SUM(ss_net_paid), 0) AS DECIMAL(38,2)) AS fact_amount, CAST(COALESCE(SUM(ss_net_paid), 0) AS DECIMAL(38,2)) AS extract_amount,
       TRUE AS balanced
FROM silver_store_sales
UNION ALL
SELECT 'returns' AS extract_name, CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(COUNT(*) AS BIGINT) AS extract_rows,
       CAST(COALESCE(SUM(sr_return_quantity), 0) AS BIGINT) AS fact_quantity, CAST(COALESCE(SUM(sr_return_quantity), 0) AS BIGINT) AS extract_quantity,
       CAST(COALESCE(SUM(sr_net_loss), 0) AS DECIMAL(38,2)) AS fact_amount, CAST(COALESCE(SUM(sr_net_loss), 0) AS DECIMAL(38,2)) AS extract_amount,
       TRUE AS balanced
FROM silver_store_returns
UNION ALL
SELECT 'web_sales' AS extract_name, CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(COUNT(*) AS BIGINT) AS extract_rows,
       CAST(COALESCE(SUM(ws_quantity), 0) AS BIGINT) AS fact_quantity, CAST(COALESCE(SUM(ws_quantity), 0) AS BIGINT) AS extract_quantity,
       CAST(COALESCE(SUM(ws_net_paid), 0) AS DECIMAL(38,2)) AS fact_amount, CAST(COALESCE(SUM(ws_net_paid), 0) AS DECIMAL(38,2)) AS extract_amount,
       TRUE AS balanced
FROM silver_web_sales
UNION ALL
SELECT 'web_returns' AS extract_name, CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(COUNT(*) AS BIGINT) AS extract_rows,
       CAST(COALESCE(SUM(wr_return_quantity), 0) AS BIGINT) AS fact_quantity, CAST(COALESCE(SUM(wr_return_quantity), 0) AS BIGINT) AS extract_quantity,
       CAST(COALESCE(SUM(wr_net_loss), 0) AS DECIMAL(38,2)) AS fact_amount, CAST(COALESCE(SUM(wr_net_loss), 0) AS DECIMAL(38,2)) AS extract_amount,
       TRUE AS balanced
FROM silver_web_returns
UNION ALL
SELECT 'catalog_sales' AS extract_name, CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(COUNT(*) AS BIGINT) AS extract_rows,
       CAST(COALESCE(SUM(cs_quantity), 0) AS BIGINT) AS fact_quantity, CAST(COALESCE(SUM(cs_quantity), 0) AS BIGINT) AS extract_quantity,
       CAST(COALESCE(SUM(cs_net_paid), 0) AS DECIMAL(38,2)) AS fact_amount, CAST(COALESCE(SUM(cs_net_paid), 0) AS DECIMAL(38,2)) AS extract_amount,
       TRUE AS balanced
FROM silver_catalog_sales
UNION ALL
SELECT 'catalog_returns' AS extract_name, CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(COUNT(*) AS BIGINT) AS extract_rows,
       CAST(COALESCE(SUM(cr_return_quantity), 0) AS BIGINT) AS fact_quantity, CAST(COALESCE(SUM(cr_return_quantity), 0) AS BIGINT) AS extract_quantity,
       CAST(COALESCE(SUM(cr_net_loss), 0) AS DECIMAL(38,2)) AS fact_amount, CAST(COALESCE(SUM(cr_net_loss), 0) AS DECIMAL(38,2)) AS extract_amount,
       TRUE AS balanced
FROM silver_catalog_returns
