SELECT 'customer' AS dimension, count(*) FILTER (WHERE customer_key IS NULL) AS unmatched_rows,
  count(DISTINCT customer_id) FILTER (WHERE customer_key IS NULL) AS unmatched_ids,
  CAST(coalesce(sum(total_amount) FILTER (WHERE customer_key IS NULL AND is_returned = false), 0) AS DECIMAL(22,2)) AS unmatched_revenue
FROM keyed_txn
UNION ALL
SELECT 'product', count(*) FILTER (WHERE product_key IS NULL), count(DISTINCT product_id) FILTER (WHERE product_key IS NULL),
  CAST(coalesce(sum(total_amount) FILTER (WHERE product_key IS NULL AND is_returned = false), 0) AS DECIMAL(22,2))
FROM keyed_txn
UNION ALL
SELECT 'store', count(*) FILTER (WHERE store_key IS NULL), count(DISTINCT store_id) FILTER (WHERE store_key IS NULL),
  CAST(coalesce(sum(total_amount) FILTER (WHERE store_key IS NULL AND is_returned = false), 0) AS DECIMAL(22,2))
FROM keyed_txn
UNION ALL
SELECT 'date', count(*) FILTER (WHERE date_key IS NULL), count(DISTINCT transaction_date) FILTER (WHERE date_key IS NULL),
  CAST(coalesce(sum(total_amount) FILTER (WHERE date_key IS NULL AND is_returned = false), 0) AS DECIMAL(22,2))
FROM keyed_txn
