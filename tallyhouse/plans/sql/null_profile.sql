SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
  count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE store_id IS NULL) AS store_id,
  count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date, count(*) FILTER (WHERE transaction_time IS NULL) AS transaction_time,
  count(*) FILTER (WHERE quantity IS NULL) AS quantity, count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
  count(*) FILTER (WHERE discount_pct IS NULL) AS discount_pct, count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
  count(*) FILTER (WHERE payment_method IS NULL) AS payment_method, count(*) FILTER (WHERE status IS NULL) AS status,
  count(*) FILTER (WHERE source_system IS NULL) AS source_system, count(*) FILTER (WHERE source_file IS NULL) AS source_file,
  count(*) FILTER (WHERE received_at IS NULL) AS received_at
FROM transaction_feed
