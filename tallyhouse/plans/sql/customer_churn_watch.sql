, days AS (
  SELECT DISTINCT c.customer_id, c.segment, f.transaction_date
  FROM net_fact f JOIN dim_customer c ON f.customer_key = c.customer_key AND c.is_current
  WHERE f.transaction_date IS NOT NULL AND f.transaction_date <= DATE '2026-01-01'
),
gaps AS (
  SELECT *, date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date),
                      transaction_date) AS gap
  FROM days
),
per AS (
  SELECT customer_id, segment, count(*) AS purchase_days, max(transaction_date) AS last_purchase_date,
    CAST(median(gap) AS DOUBLE) AS median_gap_days
  FROM gaps GROUP BY customer_id, segment
)
SELECT customer_id, segment, purchase_days, last_purchase_date,
  CAST(date_diff('day', last_purchase_date, DATE '2026-01-01') AS INTEGER) AS days_since_last,
  median_gap_days,
  coalesce(date_diff('day', last_purchase_date, DATE '2026-01-01') > median_gap_days * 3, false) AS at_risk
FROM per
