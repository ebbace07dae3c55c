WITH joined AS (
  SELECT ss.ss_store_sk, ss.ss_quantity, ss.ss_net_paid,
         CASE WHEN st.s_state IS NULL OR trim(st.s_state) = '' THEN 'UNKNOWN' ELSE upper(trim(st.s_state)) END AS state
  FROM silver_store_sales ss JOIN silver_store st ON ss.ss_store_sk = st.s_store_sk
)
SELECT state, CAST(COUNT(DISTINCT ss_store_sk) AS BIGINT) AS stores, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(ss_quantity) AS BIGINT) AS quantity, CAST(SUM(ss_net_paid) AS DECIMAL(38,2)) AS net_paid
FROM joined GROUP BY state
