WITH households AS (
  SELECT h.hd_demo_sk, h.hd_income_band_sk, b.ib_lower_bound, b.ib_upper_bound
  FROM silver_household_demographics h
  LEFT JOIN silver_income_band b ON h.hd_income_band_sk = b.ib_income_band_sk
)
SELECT f.*, d.d_date AS returned_d_date, i.* EXCLUDE (i_item_sk), c.* EXCLUDE (c_customer_sk),
       h.* EXCLUDE (hd_demo_sk), s.* EXCLUDE (s_store_sk)
FROM silver_store_returns f
LEFT JOIN silver_date_dim d ON f.sr_returned_date_sk = d.d_date_sk
LEFT JOIN silver_item i ON f.sr_item_sk = i.i_item_sk
LEFT JOIN customer_latest c ON f.sr_customer_sk = c.c_customer_sk
LEFT JOIN households h ON f.sr_hdemo_sk = h.hd_demo_sk
LEFT JOIN silver_store s ON f.sr_store_sk = s.s_store_sk
