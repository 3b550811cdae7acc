, sales AS (
  SELECT 'transactions' AS source, transaction_id AS sale_id, 1 AS line_no, customer_id, product_id, store_id, transaction_date AS sale_date,
    quantity, total_amount, status, is_returned FROM silver_transactions
  UNION ALL
  SELECT 'baskets', order_id, line_no, customer_id, product_id, store_id, order_date, quantity, total_amount, status, is_returned FROM silver_baskets
)
SELECT source, sale_id, line_no, customer_key, product_key, store_key, CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_key, sale_date,
  quantity, total_amount, status, is_returned
FROM sales LEFT JOIN (SELECT customer_id, customer_key FROM dim_customer) USING (customer_id)
LEFT JOIN (SELECT product_id, product_key FROM dim_product) USING (product_id) LEFT JOIN (SELECT store_id, store_key FROM dim_store) USING (store_id)
