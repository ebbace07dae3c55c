WITH RECURSIVE known AS (
  SELECT DISTINCT c_customer_sk AS sk, c_current_addr_sk AS addr FROM customer_dim WHERE c_customer_sk IS NOT NULL
),
links AS (SELECT DISTINCT a.sk AS a, b.sk AS b FROM known a JOIN known b ON a.addr = b.addr),
reached AS (
  SELECT DISTINCT sk AS start, sk AS node FROM known
  UNION
  SELECT r.start, l.b FROM reached r JOIN links l ON r.node = l.a
)
SELECT start AS c_customer_sk, MIN(node) AS household_sk, COUNT(*) AS members FROM reached GROUP BY start
