SELECT * FROM silver_catalog_sales
