SELECT * FROM silver_store_returns
