SELECT hd.hd_income_band_sk AS income_band_sk,
       MAX(ib.ib_lower_bound) AS lower_bound,
       MAX(ib.ib_upper_bound) AS upper_bound,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(ss.ss_net_paid) AS DECIMAL(38,2)) AS net_paid
FROM silver_store_sales ss
LEFT JOIN silver_household_demographics hd ON ss.ss_hdemo_sk = hd.hd_demo_sk
LEFT JOIN silver_income_band ib ON hd.hd_income_band_sk = ib.ib_income_band_sk
GROUP BY hd.hd_income_band_sk
