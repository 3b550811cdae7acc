SELECT f.transaction_id, f.transaction_date, d.year_month, c.customer_id, c.segment, c.city,
  p.product_id, p.category, p.price_tier, s.store_id, s.store_type, s.region, f.quantity,
  f.total_amount, f.is_returned
FROM fact_sales f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_customer c ON f.customer_key = c.customer_key
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_store s ON f.store_key = s.store_key
