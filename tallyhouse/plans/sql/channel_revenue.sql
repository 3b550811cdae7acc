SELECT s.store_type, s.region, count(DISTINCT f.transaction_id) AS transactions,
  CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM net_fact f JOIN dim_store s ON f.store_key = s.store_key
GROUP BY s.store_type, s.region ORDER BY s.store_type, revenue DESC
