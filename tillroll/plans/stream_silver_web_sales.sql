SELECT * FROM silver_web_sales
