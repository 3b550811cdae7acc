SELECT c.customer_id, count(*) AS transactions, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
  max(f.transaction_date) AS last_purchase_date
FROM net_fact f JOIN dim_customer c ON f.customer_key = c.customer_key AND c.is_current AND c.is_active = false
GROUP BY c.customer_id
