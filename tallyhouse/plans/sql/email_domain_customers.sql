SELECT email_domain, count(*) AS customers, count(*) FILTER (WHERE is_active) AS active_customers,
  count(*) FILTER (WHERE is_active = false) AS inactive_customers
FROM current_history GROUP BY email_domain
