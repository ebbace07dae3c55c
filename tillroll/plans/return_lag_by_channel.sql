WITH first_sale AS (
  SELECT 'store' AS channel, ss_ticket_number AS number, ss_item_sk AS item_sk, MIN(CAST(ss_sold_date_sk AS BIGINT)) AS sold
  FROM silver_store_sales WHERE ss_ticket_number IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'web', ws_order_number, ws_item_sk, MIN(CAST(ws_sold_date_sk AS BIGINT))
  FROM silver_web_sales WHERE ws_order_number IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'catalog', cs_order_number, cs_item_sk, MIN(CAST(cs_sold_date_sk AS BIGINT))
  FROM silver_catalog_sales WHERE cs_order_number IS NOT NULL GROUP BY 2, 3
),
rets AS (
  SELECT 'store' AS channel, sr_ticket_number AS number, sr_item_sk AS item_sk, CAST(sr_returned_date_sk AS BIGINT) AS returned FROM silver_store_returns
  UNION ALL SELECT 'web', wr_order_number, wr_item_sk, CAST(wr_returned_date_sk AS BIGINT) FROM silver_web_returns
  UNION ALL SELECT 'catalog', cr_order_number, cr_item_sk, CAST(cr_returned_date_sk AS BIGINT) FROM silver_catalog_returns
),
matched AS (
  SELECT r.channel, f.sold IS NOT NULL AS hit, r.returned - f.sold AS lag
  FROM rets r LEFT JOIN first_sale f ON r.channel = f.channel AND r.number = f.number AND r.item_sk = f.item_sk
),
channels AS (SELECT * FROM (VALUES ('store'), ('web'), ('catalog')) AS t(channel))
SELECT c.channel,
       CAST(COUNT(*) FILTER (WHERE m.hit) AS BIGINT) AS matched_returns,
       CAST(COUNT(*) FILTER (WHERE NOT m.hit) AS BIGINT) AS unmatched_returns,
       CAST(AVG(m.lag) FILTER (WHERE m.hit) AS DOUBLE) AS avg_lag_days,
       CAST(MAX(m.lag) FILTER (WHERE m.hit) AS BIGINT) AS max_lag_days,
       CAST(COUNT(*) FILTER (WHERE m.hit AND m.lag < 0) AS BIGINT) AS negative_lags
FROM channels c LEFT JOIN matched m ON c.channel = m.channel
GROUP BY c.channel
