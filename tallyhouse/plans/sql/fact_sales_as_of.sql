, bounded AS (
  SELECT customer_id, customer_key, effective_end_date,
    CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY effective_start_date) > 1
         THEN effective_start_date END AS valid_from
  FROM history
),
as_of_keys AS (
  SELECT t.transaction_id, b.customer_key
  FROM silver_transactions t JOIN bounded b ON t.customer_id = b.customer_id
   AND (b.valid_from IS NULL OR b.valid_from <= t.transaction_date) AND t.transaction_date < b.effective_end_date
)
SELECT f.sales_key, f.transaction_id, k.customer_key, f.product_key, f.store_key, f.date_key, f.transaction_date,
  f.txn_year, f.txn_month, f.txn_quarter, f.payment_method, f.source_system, f.status, f.is_returned,
  f.quantity, f.unit_price, f.discount_pct, f.discount_amount, f.gross_revenue, f.total_amount, f.dw_created_at
FROM fact_sales f LEFT JOIN as_of_keys k ON f.transaction_id = k.transaction_id
