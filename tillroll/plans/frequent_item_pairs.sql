WITH items AS (
  SELECT DISTINCT ss_store_sk AS store_sk, ss_ticket_number AS ticket, ss_item_sk AS item
  FROM silver_store_sales WHERE ss_ticket_number IS NOT NULL
),
n AS (SELECT COUNT(*) AS baskets FROM (SELECT DISTINCT store_sk, ticket FROM items)),
threshold AS (SELECT GREATEST(2, CAST(ceil(baskets * 0.002) AS BIGINT)) AS min_baskets, baskets FROM n),
item_baskets AS (SELECT item, COUNT(*) AS item_baskets FROM items GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS baskets
  FROM items a JOIN items b ON a.store_sk = b.store_sk AND a.ticket = b.ticket
   AND CAST(a.item AS BIGINT) < CAST(b.item AS BIGINT)
  GROUP BY 1, 2
)
SELECT p.item_a, p.item_b, CAST(p.baskets AS BIGINT) AS baskets,
       CAST(p.baskets AS DOUBLE) / t.baskets AS support,
       CAST(p.baskets AS DOUBLE) / ib.item_baskets AS confidence
FROM pairs p JOIN item_baskets ib ON p.item_a = ib.item, threshold t
WHERE p.baskets >= t.min_baskets
