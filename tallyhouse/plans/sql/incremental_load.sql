, final_cutoff AS (
  SELECT CAST(CAST(max(received_at) AS DATE) + 1 AS TIMESTAMP) AS ts FROM transaction_feed
)
SELECT f.sales_key, f.transaction_id, c.customer_key, f.product_key, f.store_key, f.date_key, f.transaction_date,
  f.txn_year, f.txn_month, f.txn_quarter, f.payment_method, f.source_system, f.status, f.is_returned,
  f.quantity, f.unit_price, f.discount_pct, f.discount_amount, f.gross_revenue, f.total_amount,
  (SELECT ts FROM final_cutoff) AS dw_created_at
FROM fact_sales f JOIN silver_transactions t ON f.transaction_id = t.transaction_id
LEFT JOIN current_history c ON t.customer_id = c.customer_id
