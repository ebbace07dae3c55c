SELECT CAST(ib_income_band_sk AS VARCHAR) AS ib_income_band_sk,
       CAST(ib_lower_bound AS INTEGER) AS ib_lower_bound,
       CAST(ib_upper_bound AS INTEGER) AS ib_upper_bound
FROM income_band
WHERE ib_income_band_sk IS NOT NULL AND ib_lower_bound < ib_upper_bound
