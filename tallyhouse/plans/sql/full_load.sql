SELECT 'bronze' AS layer, 'customers' AS table_name, (SELECT count(*) FROM customer_feed) AS row_count
UNION ALL SELECT 'bronze', 'products', (SELECT count(*) FROM product_feed)
UNION ALL SELECT 'bronze', 'stores', (SELECT count(*) FROM store_feed)
UNION ALL SELECT 'bronze', 'transactions', (SELECT count(*) FROM transaction_feed)
UNION ALL SELECT 'silver', 'customers', (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'silver', 'products', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver', 'stores', (SELECT count(*) FROM silver_stores)
UNION ALL SELECT 'silver', 'transactions', (SELECT count(*) FROM silver_transactions)
UNION ALL SELECT 'gold', 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'gold', 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'gold', 'dim_store', (SELECT count(*) FROM dim_store)
UNION ALL SELECT 'gold', 'dim_customer', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact_sales)
