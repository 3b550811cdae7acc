, nexts AS (
  SELECT *, lead(effective_start_date) OVER (PARTITION BY customer_id ORDER BY effective_start_date, customer_key) AS next_start
  FROM history
)
SELECT 'open_versions' AS check_name,
  (SELECT count(*) FROM (SELECT customer_id FROM history GROUP BY 1 HAVING count(*) FILTER (WHERE is_current) <> 1)) AS violations
UNION ALL SELECT 'open_end', count(*) FILTER (WHERE is_current IS DISTINCT FROM (effective_end_date = DATE '9999-12-31')) FROM history
UNION ALL SELECT 'bad_interval', count(*) FILTER (WHERE NOT (effective_start_date < effective_end_date)) FROM history
UNION ALL SELECT 'overlap', count(*) FILTER (WHERE effective_end_date > next_start) FROM nexts
UNION ALL SELECT 'gap', count(*) FILTER (WHERE effective_end_date < next_start) FROM nexts
UNION ALL SELECT 'duplicate_key', (SELECT count(*) FROM (SELECT customer_key FROM history GROUP BY 1 HAVING count(*) > 1))
