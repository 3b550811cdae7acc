, daily AS (
  SELECT s.store_id, f.transaction_date AS sale_date, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
    count(*) AS lines, date_diff('day', DATE '1970-01-01', f.transaction_date) AS day
  FROM net_fact f JOIN dim_store s ON f.store_key = s.store_key
  WHERE f.transaction_date IS NOT NULL GROUP BY s.store_id, f.transaction_date
),
with_trailing AS (
  SELECT store_id, sale_date, revenue, lines,
    count(*) OVER w AS trailing_days,
    avg(CAST(revenue AS DOUBLE)) OVER w AS trailing_mean,
    stddev_samp(CAST(revenue AS DOUBLE)) OVER w AS trailing_std
  FROM daily WINDOW w AS (PARTITION BY store_id ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN trailing_days >= 14 AND trailing_std > 0
               THEN (CAST(revenue AS DOUBLE) - trailing_mean) / trailing_std END AS z_score,
  coalesce(abs(CASE WHEN trailing_days >= 14 AND trailing_std > 0
               THEN (CAST(revenue AS DOUBLE) - trailing_mean) / trailing_std END) > 3.0, false) AS is_anomaly
FROM with_trailing
