SELECT d.full_date, d.is_weekend, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
  count(*) AS transactions, CAST(sum(f.quantity) AS BIGINT) AS units
FROM net_fact f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.full_date, d.is_weekend ORDER BY d.full_date
