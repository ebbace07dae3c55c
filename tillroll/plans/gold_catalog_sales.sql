WITH households AS (
  SELECT h.hd_demo_sk, h.hd_income_band_sk, b.ib_lower_bound, b.ib_upper_bound
  FROM silver_household_demographics h
  LEFT JOIN silver_income_band b ON h.hd_income_band_sk = b.ib_income_band_sk
),
bill_customer AS (
  SELECT c_customer_sk AS bill_customer_key, COLUMNS(* EXCLUDE (c_customer_sk)) AS 'bill_\0'
  FROM customer_latest
),
bill_household AS (
  SELECT hd_demo_sk AS bill_household_key, COLUMNS(* EXCLUDE (hd_demo_sk)) AS 'bill_\0'
  FROM households
),
ship_customer AS (
  SELECT c_customer_sk AS ship_customer_key, COLUMNS(* EXCLUDE (c_customer_sk)) AS 'ship_\0'
  FROM customer_latest
),
ship_household AS (
  SELECT hd_demo_sk AS ship_household_key, COLUMNS(* EXCLUDE (hd_demo_sk)) AS 'ship_\0'
  FROM households
)
SELECT f.*,
       d0.d_date AS sold_d_date,
       d1.d_date AS ship_d_date,
       i.* EXCLUDE (i_item_sk),
       bill_c.* EXCLUDE (bill_customer_key),
       bill_h.* EXCLUDE (bill_household_key),
       ship_c.* EXCLUDE (ship_customer_key),
       ship_h.* EXCLUDE (ship_household_key)
FROM silver_catalog_sales f
LEFT JOIN silver_date_dim d0 ON f.cs_sold_date_sk = d0.d_date_sk
LEFT JOIN silver_date_dim d1 ON f.cs_ship_date_sk = d1.d_date_sk
LEFT JOIN silver_item i ON f.cs_item_sk = i.i_item_sk
LEFT JOIN bill_customer bill_c ON f.cs_bill_customer_sk = bill_c.bill_customer_key
LEFT JOIN bill_household bill_h ON f.cs_bill_hdemo_sk = bill_h.bill_household_key
LEFT JOIN ship_customer ship_c ON f.cs_ship_customer_sk = ship_c.ship_customer_key
LEFT JOIN ship_household ship_h ON f.cs_ship_hdemo_sk = ship_h.ship_household_key
