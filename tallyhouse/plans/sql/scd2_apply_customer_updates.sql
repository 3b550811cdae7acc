, first_opened AS (
  SELECT * FROM opened WHERE as_of <= (SELECT min(as_of) FROM clean_update)
)
SELECT substr(sha256(customer_id || '|' || strftime(as_of, '%Y-%m-%d') || ' 00:00:00'), 1, 16) AS customer_key,
  customer_id, full_name, first_name, last_name, email, email_domain, city, segment, signup_date,
  is_active, customer_tenure_days, as_of AS effective_start_date,
  coalesce(lead(as_of) OVER v, DATE '9999-12-31') AS effective_end_date,
  lead(as_of) OVER v IS NULL AS is_current,
  CAST(as_of AS TIMESTAMP) AS dw_created_at,
  CAST(coalesce(lead(as_of) OVER v, as_of) AS TIMESTAMP) AS dw_updated_at
FROM first_opened
WINDOW v AS (PARTITION BY customer_id ORDER BY as_of)
