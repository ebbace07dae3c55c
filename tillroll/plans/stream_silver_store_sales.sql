SELECT * FROM silver_store_sales
