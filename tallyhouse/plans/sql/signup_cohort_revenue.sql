, cur AS (SELECT * FROM dim_customer WHERE is_current AND signup_date IS NOT NULL),
sizes AS (SELECT strftime(signup_date, '%Y-%m') AS cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cur GROUP BY 1)
SELECT strftime(c.signup_date, '%Y-%m') AS cohort_month,
  CAST((year(f.transaction_date) * 12 + month(f.transaction_date)) - (year(c.signup_date) * 12 + month(c.signup_date)) AS INTEGER) AS months_since_signup,
  count(DISTINCT c.customer_id) AS customers, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
  any_value(s.cohort_size) AS cohort_size
FROM net_fact f JOIN cur c ON f.customer_key = c.customer_key
JOIN sizes s ON s.cohort_month = strftime(c.signup_date, '%Y-%m')
WHERE f.transaction_date IS NOT NULL
GROUP BY 1, 2
