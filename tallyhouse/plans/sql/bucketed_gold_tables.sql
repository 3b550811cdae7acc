SELECT t.transaction_id, t.customer_id, c.customer_key, c.full_name, c.city, c.segment, t.transaction_date, t.is_returned, t.total_amount
FROM silver_transactions t LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
