, net_product AS (SELECT f.*, p.category, p.price_tier FROM net_fact f JOIN dim_product p USING (product_key)),
net_store AS (SELECT f.*, s.store_type, s.region FROM net_fact f JOIN dim_store s USING (store_key)),
lines AS (
  SELECT 'sales_kpis' AS report, NULL AS group_1, NULL AS group_2, sum(total_amount) AS revenue, count(DISTINCT transaction_id) AS transactions FROM net_fact
  UNION ALL SELECT 'monthly_revenue', year_month, NULL, sum(total_amount), count(*) FROM net_fact JOIN dim_date USING (date_key) GROUP BY year_month
  UNION ALL SELECT 'quarterly_revenue', CAST(txn_year AS VARCHAR), CAST(txn_quarter AS VARCHAR), sum(total_amount), NULL FROM net_fact GROUP BY txn_year, txn_quarter
  UNION ALL SELECT 'category_revenue', category, price_tier, sum(total_amount), NULL FROM net_product GROUP BY category, price_tier
  UNION ALL SELECT 'channel_revenue', store_type, region, sum(total_amount), count(DISTINCT transaction_id) FROM net_store GROUP BY store_type, region
  UNION ALL (SELECT 'top_customers', customer_id, NULL, sum(total_amount) AS revenue, count(*) FROM net_fact JOIN dim_customer USING (customer_key)
    GROUP BY customer_id ORDER BY revenue DESC, customer_id LIMIT 10)
  UNION ALL SELECT 'return_rate', category, NULL, NULL, count(*) FROM fact_sales JOIN dim_product USING (product_key) GROUP BY category)
SELECT report, group_1, group_2, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(transactions AS BIGINT) AS transactions FROM lines
