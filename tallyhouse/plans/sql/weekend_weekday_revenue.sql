SELECT txn_year, is_weekend, count(*) AS transactions, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
  CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value,
  count(DISTINCT transaction_date) AS days,
  CASE WHEN count(DISTINCT transaction_date) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT transaction_date) END AS revenue_per_day
FROM silver_transactions WHERE is_returned = false GROUP BY txn_year, is_weekend
