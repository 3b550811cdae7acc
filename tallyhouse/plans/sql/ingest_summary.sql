, counts AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_feed) AS rows
  UNION ALL SELECT 'products', (SELECT count(*) FROM product_feed)
  UNION ALL SELECT 'stores', (SELECT count(*) FROM store_feed)
  UNION ALL SELECT 'transactions', (SELECT count(*) FROM transaction_feed)
)
SELECT table_name, rows, '2022-01-01 00:00:00' AS batch_run_ts FROM counts
UNION ALL SELECT 'total', CAST(sum(rows) AS BIGINT), '2022-01-01 00:00:00' FROM counts
