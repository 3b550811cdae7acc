, monthly AS (
  SELECT s.store_id, d.year_month, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
  FROM net_fact f JOIN dim_store s ON f.store_key = s.store_key JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY s.store_id, d.year_month
)
SELECT store_id, year_month, revenue,
  CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(22,2)) AS cumulative_revenue
FROM monthly
