, per AS (
  SELECT c.segment, c.customer_id, count(DISTINCT f.transaction_date) AS days
  FROM net_fact f JOIN dim_customer c ON f.customer_key = c.customer_key AND c.is_current
  GROUP BY c.segment, c.customer_id
)
SELECT segment, count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
  CAST(count(*) FILTER (WHERE days >= 2) * 100 AS DOUBLE) / count(*) AS repeat_rate_pct
FROM per GROUP BY segment
