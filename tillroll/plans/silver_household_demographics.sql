SELECT CAST(hd_demo_sk AS VARCHAR) AS hd_demo_sk, CAST(hd_income_band_sk AS VARCHAR) AS hd_income_band_sk
FROM household_demographics
WHERE hd_demo_sk IS NOT NULL AND hd_income_band_sk IS NOT NULL
