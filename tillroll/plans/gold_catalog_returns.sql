WITH households AS (
  SELECT h.hd_demo_sk, h.hd_income_band_sk, b.ib_lower_bound, b.ib_upper_bound
  FROM silver_household_demographics h
  LEFT JOIN silver_income_band b ON h.hd_income_band_sk = b.ib_income_band_sk
),
refunded_customer AS (
  SELECT c_customer_sk AS refunded_customer_key, COLUMNS(* EXCLUDE (c_customer_sk)) AS 'refunded_\0'
  FROM customer_latest
),
refunded_household AS (
  SELECT hd_demo_sk AS refunded_household_key, COLUMNS(* EXCLUDE (hd_demo_sk)) AS 'refunded_\0'
  FROM households
),
returning_customer AS (
  SELECT c_customer_sk AS returning_customer_key, COLUMNS(* EXCLUDE (c_customer_sk)) AS 'returning_\0'
  FROM customer_latest
),
returning_household AS (
  SELECT hd_demo_sk AS returning_household_key, COLUMNS(* EXCLUDE (hd_demo_sk)) AS 'returning_\0'
  FROM households
)
SELECT f.*,
       d0.d_date AS returned_d_date,
       i.* EXCLUDE (i_item_sk),
       refunded_c.* EXCLUDE (refunded_customer_key),
       refunded_h.* EXCLUDE (refunded_household_key),
       returning_c.* EXCLUDE (returning_customer_key),
       returning_h.* EXCLUDE (returning_household_key)
FROM silver_catalog_returns f
LEFT JOIN silver_date_dim d0 ON f.cr_returned_date_sk = d0.d_date_sk
LEFT JOIN silver_item i ON f.cr_item_sk = i.i_item_sk
LEFT JOIN refunded_customer refunded_c ON f.cr_refunded_customer_sk = refunded_c.refunded_customer_key
LEFT JOIN refunded_household refunded_h ON f.cr_refunded_hdemo_sk = refunded_h.refunded_household_key
LEFT JOIN returning_customer returning_c ON f.cr_returning_customer_sk = returning_c.returning_customer_key
LEFT JOIN returning_household returning_h ON f.cr_returning_hdemo_sk = returning_h.returning_household_key
