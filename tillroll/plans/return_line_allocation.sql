WITH sold AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item, ss_sold_date_sk AS day, ss_sales_price AS price, ss_quantity AS quantity,
         sum(ss_quantity) OVER (PARTITION BY ss_ticket_number, ss_item_sk
                                ORDER BY CAST(ss_sold_date_sk AS BIGINT), ss_sales_price, ss_quantity ROWS UNBOUNDED PRECEDING) AS upto
  FROM silver_store_sales WHERE ss_ticket_number IS NOT NULL
), returned AS (
  SELECT row_number() OVER () AS line, sr_ticket_number AS ticket, sr_item_sk AS item, sr_returned_date_sk AS day,
         sr_return_amt AS amount, sr_return_quantity AS quantity,
         sum(sr_return_quantity) OVER (PARTITION BY sr_ticket_number, sr_item_sk
                                       ORDER BY CAST(sr_returned_date_sk AS BIGINT), sr_return_amt, sr_return_quantity ROWS UNBOUNDED PRECEDING) AS upto
  FROM silver_store_returns
), matched AS (
  SELECT r.line, r.ticket, r.item, r.day, r.amount, r.quantity, s.day AS sold_day, s.price, s.quantity AS sold_quantity,
         least(r.upto, s.upto) - greatest(r.upto - r.quantity, s.upto - s.quantity) AS units
  FROM returned r JOIN sold s ON r.ticket = s.ticket AND r.item = s.item
   AND r.upto - r.quantity < s.upto AND s.upto - s.quantity < r.upto
  WHERE r.quantity > 0 AND s.quantity > 0
), unmatched AS (
  SELECT r.ticket, r.item, r.day, r.amount, r.quantity, r.quantity - coalesce(m.units, 0) AS units
  FROM returned r LEFT JOIN (SELECT line, sum(units) AS units FROM matched GROUP BY line) m ON r.line = m.line
)
SELECT ticket AS ticket_number, item AS item_sk, day AS returned_date_sk, amount AS return_amt, quantity AS returned_quantity,
       sold_day AS sold_date_sk, price AS sales_price, sold_quantity, CAST(units AS BIGINT) AS units
FROM matched
UNION ALL
SELECT ticket, item, day, amount, quantity, NULL, NULL, NULL, CAST(units AS BIGINT) FROM unmatched WHERE units > 0
