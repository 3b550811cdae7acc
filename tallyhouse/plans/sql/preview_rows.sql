SELECT * FROM silver_transactions ORDER BY transaction_id LIMIT 5
