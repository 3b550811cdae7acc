SELECT transaction_id, customer_id, product_id, store_id, transaction_date, transaction_ts, quantity,
  unit_price, discount_pct, total_amount, payment_method, status, source_system, source_file, received_at
FROM typed_txn
