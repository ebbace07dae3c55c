WITH dated AS (
  SELECT ROW_NUMBER() OVER () AS line, s.ss_ticket_number, s.ss_item_sk, d.d_date AS sold_date, p.i_item_id, s.ss_sales_price
  FROM silver_store_sales s
  LEFT JOIN silver_date_dim d ON s.ss_sold_date_sk = d.d_date_sk
  LEFT JOIN (SELECT CAST(i_item_sk AS VARCHAR) AS sk, MIN(i_item_id) AS i_item_id FROM item GROUP BY 1) p ON s.ss_item_sk = p.sk
),
candidates AS (
  SELECT dated.*, v.i_item_sk AS version_item_sk, v.i_current_price AS version_price,
         ROW_NUMBER() OVER (PARTITION BY line ORDER BY v.i_rec_start_date DESC NULLS LAST, CAST(v.i_item_sk AS BIGINT) DESC,
                            v.i_rec_end_date DESC NULLS LAST, v.i_current_price DESC) AS nth
  FROM dated
  LEFT JOIN silver_item_with_current v
    ON dated.i_item_id = v.i_item_id AND dated.sold_date >= v.i_rec_start_date
   AND (v.i_rec_end_date IS NULL OR dated.sold_date <= v.i_rec_end_date)
)
SELECT ss_ticket_number, ss_item_sk, sold_date, i_item_id, version_item_sk, version_price, ss_sales_price
FROM candidates WHERE nth = 1
