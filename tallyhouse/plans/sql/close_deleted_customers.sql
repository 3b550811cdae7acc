, deletion AS (
  SELECT customer_id, CAST(try_strptime(deleted_on, '%Y-%m-%d') AS DATE) AS day FROM customer_deletion_feed
  WHERE regexp_full_match(deleted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
ended AS (
  SELECT h.*, CASE WHEN is_current THEN (SELECT min(day) FROM deletion d WHERE d.customer_id = h.customer_id AND day >= h.effective_start_date) END AS day
  FROM history h
)
SELECT * EXCLUDE (day) REPLACE (coalesce(day, effective_end_date) AS effective_end_date, is_current AND day IS NULL AS is_current,
  coalesce(CAST(day AS TIMESTAMP), dw_updated_at) AS dw_updated_at) FROM ended
