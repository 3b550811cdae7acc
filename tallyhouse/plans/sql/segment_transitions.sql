, moves AS (
  SELECT customer_id, segment, effective_start_date,
    lag(segment) OVER (PARTITION BY customer_id ORDER BY effective_start_date) AS from_segment,
    lag(effective_start_date) OVER (PARTITION BY customer_id ORDER BY effective_start_date) AS prev_start
  FROM history
)
SELECT from_segment, segment AS to_segment, CAST(year(effective_start_date) AS INTEGER) AS change_year,
  count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM moves WHERE prev_start IS NOT NULL AND from_segment IS DISTINCT FROM segment
GROUP BY 1, 2, 3
