, per AS (
  SELECT txn_year, payment_method, count(*) AS transactions, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM net_fact WHERE txn_year IS NOT NULL GROUP BY txn_year, payment_method
)
SELECT *, CAST(revenue * 100 AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY txn_year) AS DOUBLE) AS share_pct FROM per
