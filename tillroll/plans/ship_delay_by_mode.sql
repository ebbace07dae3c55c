WITH lines AS (
  SELECT 'web' AS channel, ws_ship_mode_sk AS ship_mode_sk, CAST(ws_ship_date_sk AS BIGINT) - CAST(ws_sold_date_sk AS BIGINT) AS delay FROM silver_web_sales
  UNION ALL
  SELECT 'catalog', cs_ship_mode_sk, CAST(cs_ship_date_sk AS BIGINT) - CAST(cs_sold_date_sk AS BIGINT) FROM silver_catalog_sales
)
SELECT channel, ship_mode_sk, CAST(COUNT(*) AS BIGINT) AS lines, CAST(AVG(delay) AS DOUBLE) AS avg_delay_days,
       CAST(MAX(delay) AS BIGINT) AS max_delay_days, CAST(COUNT(*) FILTER (WHERE delay < 0) AS BIGINT) AS early_lines
FROM lines GROUP BY channel, ship_mode_sk
