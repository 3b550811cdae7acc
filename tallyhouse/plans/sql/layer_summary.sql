SELECT 'silver' AS layer, 'customers' AS table_name, (SELECT count(*) FROM silver_customers) AS rows, 12 AS columns
UNION ALL SELECT 'silver', 'products', (SELECT count(*) FROM silver_products), 11
UNION ALL SELECT 'silver', 'stores', (SELECT count(*) FROM silver_stores), 9
UNION ALL SELECT 'silver', 'transactions', (SELECT count(*) FROM silver_transactions), 22
UNION ALL SELECT 'gold', 'dim_date', (SELECT count(*) FROM dim_date), NULL
UNION ALL SELECT 'gold', 'dim_product', (SELECT count(*) FROM dim_product), NULL
UNION ALL SELECT 'gold', 'dim_store', (SELECT count(*) FROM dim_store), NULL
UNION ALL SELECT 'gold', 'dim_customer', (SELECT count(*) FROM dim_customer), NULL
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact_sales), NULL
