SELECT c.customer_id, c.full_name, c.segment, c.city, count(*) AS total_orders,
  CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS lifetime_value,
  CAST(sum(f.total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM net_fact f JOIN dim_customer c ON f.customer_key = c.customer_key AND c.is_current
GROUP BY c.customer_id, c.full_name, c.segment, c.city
ORDER BY lifetime_value DESC, c.customer_id ASC LIMIT 10
