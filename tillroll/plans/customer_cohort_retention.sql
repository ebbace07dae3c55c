WITH lines AS (
  SELECT ss_customer_sk AS customer_sk, ss_sold_date_sk AS date_sk, ss_net_paid AS net_paid FROM silver_store_sales
  UNION ALL
  SELECT ws_bill_customer_sk, ws_sold_date_sk, ws_net_paid FROM silver_web_sales
  UNION ALL
  SELECT cs_bill_customer_sk, cs_sold_date_sk, cs_net_paid FROM silver_catalog_sales
),
dated AS (
  SELECT customer_sk, net_paid, make_date(d.d_year, d.d_moy, 1) AS month
  FROM lines JOIN date_dim d ON lines.date_sk = CAST(d.d_date_sk AS VARCHAR)
  WHERE customer_sk IS NOT NULL
),
firsts AS (SELECT customer_sk, MIN(month) AS cohort FROM dated GROUP BY customer_sk),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month,
       CAST(datediff('month', cohort, dated.month) AS INTEGER) AS months_since, cohort_size,
       COUNT(DISTINCT customer_sk) AS customers, COUNT(DISTINCT customer_sk) / cohort_size AS retention,
       CAST(SUM(net_paid) AS DECIMAL(38,2)) AS net_paid
FROM dated JOIN firsts USING (customer_sk) JOIN sizes USING (cohort)
GROUP BY cohort, dated.month, cohort_size
