, checks AS (
  SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'full_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE full_date IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'year' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE year IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'quarter' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE quarter IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'month_num' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month_num IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'month_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month_name IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'month_short' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month_short IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'week_of_year' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE week_of_year IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'day_of_month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day_of_month IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'day_of_week' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day_of_week IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'day_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day_name IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'is_weekend' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_weekend IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'year_month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE year_month IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date' AS table_name, 'year_quarter' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE year_quarter IS NULL) AS violations FROM dim_date
  UNION ALL
  SELECT 'dim_date', 'month_name', 'max_length', count(*) FILTER (WHERE length(month_name) > 20) FROM dim_date
  UNION ALL
  SELECT 'dim_date', 'month_short', 'max_length', count(*) FILTER (WHERE length(month_short) > 5) FROM dim_date
  UNION ALL
  SELECT 'dim_date', 'day_name', 'max_length', count(*) FILTER (WHERE length(day_name) > 15) FROM dim_date
  UNION ALL
  SELECT 'dim_date', 'year_month', 'max_length', count(*) FILTER (WHERE length(year_month) > 8) FROM dim_date
  UNION ALL
  SELECT 'dim_date', 'year_quarter', 'max_length', count(*) FILTER (WHERE length(year_quarter) > 8) FROM dim_date
  UNION ALL
  SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM dim_customer
  UNION ALL
  SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM dim_customer
  UNION ALL
  SELECT 'dim_customer' AS table_name, 'effective_start_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE effective_start_date IS NULL) AS violations FROM dim_customer
  UNION ALL
  SELECT 'dim_customer' AS table_name, 'effective_end_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE effective_end_date IS NULL) AS violations FROM dim_customer
  UNION ALL
  SELECT 'dim_customer' AS table_name, 'is_current' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_current IS NULL) AS violations FROM dim_customer
  UNION ALL
  SELECT 'dim_customer', 'customer_key', 'max_length', count(*) FILTER (WHERE length(customer_key) > 16) FROM dim_customer
  UNION ALL
  SELECT 'dim_customer', 'customer_id', 'max_length', count(*) FILTER (WHERE length(customer_id) > 10) FROM dim_customer
  UNION ALL
  SELECT 'dim_customer', 'full_name', 'max_length', count(*) FILTER (WHERE length(full_name) > 100) FROM dim_customer
  UNION ALL
  SELECT 'dim_customer', 'first_name', 'max_length', count(*) FILTER (WHERE length(first_name) > 50) FROM dim_customer
  UNION ALL
  SELECT 'dim_customer', 'last_name', 'max_length', count(*) FILTER (WHERE length(last_name) > 50) FROM dim_customer
  UNION ALL
  SELECT 'dim_customer', 'email', 'max_length', count(*) FILTER (WHERE length(email) > 100) FROM dim_customer
  UNION ALL
  SELECT 'dim_customer', 'email_domain', 'max_length', count(*) FILTER (WHERE length(email_domain) > 50) FROM dim_customer
  UNION ALL
  SELECT 'dim_customer', 'city', 'max_length', count(*) FILTER (WHERE length(city) > 50) FROM dim_customer
  UNION ALL
  SELECT 'dim_customer', 'segment', 'max_length', count(*) FILTER (WHERE length(segment) > 20) FROM dim_customer
  UNION ALL
  SELECT 'dim_product' AS table_name, 'product_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_key IS NULL) AS violations FROM dim_product
  UNION ALL
  SELECT 'dim_product' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM dim_product
  UNION ALL
  SELECT 'dim_product', 'product_key', 'max_length', count(*) FILTER (WHERE length(product_key) > 16) FROM dim_product
  UNION ALL
  SELECT 'dim_product', 'product_id', 'max_length', count(*) FILTER (WHERE length(product_id) > 10) FROM dim_product
  UNION ALL
  SELECT 'dim_product', 'product_name', 'max_length', count(*) FILTER (WHERE length(product_name) > 100) FROM dim_product
  UNION ALL
  SELECT 'dim_product', 'category', 'max_length', count(*) FILTER (WHERE length(category) > 50) FROM dim_product
  UNION ALL
  SELECT 'dim_product', 'sub_category', 'max_length', count(*) FILTER (WHERE length(sub_category) > 50) FROM dim_product
  UNION ALL
  SELECT 'dim_product', 'price_tier', 'max_length', count(*) FILTER (WHERE length(price_tier) > 20) FROM dim_product
  UNION ALL
  SELECT 'dim_product', 'supplier', 'max_length', count(*) FILTER (WHERE length(supplier) > 50) FROM dim_product
  UNION ALL
  SELECT 'dim_store' AS table_name, 'store_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE store_key IS NULL) AS violations FROM dim_store
  UNION ALL
  SELECT 'dim_store' AS table_name, 'store_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE store_id IS NULL) AS violations FROM dim_store
  UNION ALL
  SELECT 'dim_store', 'store_key', 'max_length', count(*) FILTER (WHERE length(store_key) > 16) FROM dim_store
  UNION ALL
  SELECT 'dim_store', 'store_id', 'max_length', count(*) FILTER (WHERE length(store_id) > 10) FROM dim_store
  UNION ALL
  SELECT 'dim_store', 'store_name', 'max_length', count(*) FILTER (WHERE length(store_name) > 100) FROM dim_store
  UNION ALL
  SELECT 'dim_store', 'store_type', 'max_length', count(*) FILTER (WHERE length(store_type) > 20) FROM dim_store
  UNION ALL
  SELECT 'dim_store', 'city', 'max_length', count(*) FILTER (WHERE length(city) > 50) FROM dim_store
  UNION ALL
  SELECT 'dim_store', 'region', 'max_length', count(*) FILTER (WHERE length(region) > 20) FROM dim_store
  UNION ALL
  SELECT 'fact_sales' AS table_name, 'sales_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE sales_key IS NULL) AS violations FROM fact_sales
  UNION ALL
  SELECT 'fact_sales' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE transaction_id IS NULL) AS violations FROM fact_sales
  UNION ALL
  SELECT 'fact_sales', 'sales_key', 'max_length', count(*) FILTER (WHERE length(sales_key) > 16) FROM fact_sales
  UNION ALL
  SELECT 'fact_sales', 'transaction_id', 'max_length', count(*) FILTER (WHERE length(transaction_id) > 15) FROM fact_sales
  UNION ALL
  SELECT 'fact_sales', 'customer_key', 'max_length', count(*) FILTER (WHERE length(customer_key) > 16) FROM fact_sales
  UNION ALL
  SELECT 'fact_sales', 'product_key', 'max_length', count(*) FILTER (WHERE length(product_key) > 16) FROM fact_sales
  UNION ALL
  SELECT 'fact_sales', 'store_key', 'max_length', count(*) FILTER (WHERE length(store_key) > 16) FROM fact_sales
  UNION ALL
  SELECT 'fact_sales', 'payment_method', 'max_length', count(*) FILTER (WHERE length(payment_method) > 20) FROM fact_sales
  UNION ALL
  SELECT 'fact_sales', 'source_system', 'max_length', count(*) FILTER (WHERE length(source_system) > 20) FROM fact_sales
  UNION ALL
  SELECT 'fact_sales', 'status', 'max_length', count(*) FILTER (WHERE length(status) > 20) FROM fact_sales
)
SELECT * FROM checks WHERE violations > 0
