WITH lines AS (
  SELECT * FROM silver_store_sales WHERE ss_ticket_number IS NOT NULL
)
SELECT ss_store_sk AS store_sk,
       CAST(COUNT(DISTINCT ss_ticket_number) AS BIGINT) AS baskets,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT ss_ticket_number) AS avg_lines,
       CAST(SUM(ss_net_paid) AS DOUBLE) / COUNT(DISTINCT ss_ticket_number) AS avg_basket_net_paid
FROM lines GROUP BY ss_store_sk
