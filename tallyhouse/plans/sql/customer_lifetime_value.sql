SELECT c.customer_id, c.segment, count(*) AS total_orders, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS lifetime_value,
  CAST(sum(f.total_amount) AS DOUBLE) / count(*) AS avg_order_value,
  min(f.transaction_date) AS first_purchase_date, max(f.transaction_date) AS last_purchase_date
FROM net_fact f JOIN dim_customer c ON f.customer_key = c.customer_key AND c.is_current
GROUP BY c.customer_id, c.segment
