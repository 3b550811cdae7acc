, base AS (
  SELECT c.customer_id, CAST(date_diff('day', max(f.transaction_date), DATE '2026-01-01') AS INTEGER) AS recency_days,
    count(DISTINCT f.transaction_id) AS frequency, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS monetary
  FROM net_fact f JOIN dim_customer c ON f.customer_key = c.customer_key AND c.is_current
  WHERE f.transaction_date IS NOT NULL AND f.transaction_date <= DATE '2026-01-01'
  GROUP BY c.customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER (ORDER BY monetary ASC, customer_id) AS INTEGER) AS m_score
FROM base
