, per AS (
  SELECT s.store_id, s.region, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
  FROM net_fact f JOIN dim_store s ON f.store_key = s.store_key GROUP BY s.store_id, s.region
)
SELECT store_id, region, revenue, CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS INTEGER) AS region_rank,
  CAST(revenue * 100 AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY region) AS DOUBLE) AS region_share_pct
FROM per
