SELECT * FROM silver_baskets
