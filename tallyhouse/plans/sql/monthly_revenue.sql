SELECT d.year_month, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS transactions,
  count(DISTINCT f.customer_key) AS unique_customers,
  CAST(sum(f.total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM net_fact f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year_month ORDER BY d.year_month
