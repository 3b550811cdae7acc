SELECT s.store_id, count(*) AS lines, count(*) FILTER (WHERE f.is_returned) AS returned,
  CAST(CAST((2 * 10000 * count(*) FILTER (WHERE f.is_returned) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01
       AS DECIMAL(5,2)) AS return_rate_pct,
  CAST(coalesce(sum(f.total_amount) FILTER (WHERE f.is_returned), 0) AS DECIMAL(22,2)) AS returned_amount
FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key GROUP BY s.store_id
