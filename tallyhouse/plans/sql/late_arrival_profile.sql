SELECT CAST(received_at AS DATE) AS received_date, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', transaction_date, CAST(received_at AS DATE)) > 1) AS late_rows,
  CAST(max(date_diff('day', transaction_date, CAST(received_at AS DATE))) AS INTEGER) AS max_lag_days,
  count(DISTINCT transaction_date) FILTER (WHERE date_diff('day', transaction_date, CAST(received_at AS DATE)) > 1) AS late_dates
FROM typed_txn WHERE transaction_date IS NOT NULL GROUP BY 1 ORDER BY 1
