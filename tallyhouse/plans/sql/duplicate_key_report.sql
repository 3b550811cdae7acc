SELECT 'customer_feed' AS table_name, (SELECT count(*) FROM customer_feed) AS rows,
  (SELECT count(*) FROM customer_feed WHERE customer_id IS NULL) AS null_keys,
  (SELECT count(DISTINCT customer_id) FROM customer_feed) AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM customer_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed)) AS exact_repeats
UNION ALL
SELECT 'customer_update_feed', (SELECT count(*) FROM customer_update_feed),
  (SELECT count(*) FROM customer_update_feed WHERE customer_id IS NULL OR update_date IS NULL),
  (SELECT count(*) FROM (SELECT DISTINCT customer_id, update_date FROM customer_update_feed WHERE customer_id IS NOT NULL AND update_date IS NOT NULL)),
  (SELECT count(*) FROM (SELECT customer_id, update_date FROM customer_update_feed WHERE customer_id IS NOT NULL AND update_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)),
  (SELECT count(*) FROM customer_update_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_update_feed))
UNION ALL
SELECT 'product_feed', (SELECT count(*) FROM product_feed), (SELECT count(*) FROM product_feed WHERE product_id IS NULL),
  (SELECT count(DISTINCT product_id) FROM product_feed),
  (SELECT count(*) FROM (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM product_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_feed))
UNION ALL
SELECT 'store_feed', (SELECT count(*) FROM store_feed), (SELECT count(*) FROM store_feed WHERE store_id IS NULL),
  (SELECT count(DISTINCT store_id) FROM store_feed),
  (SELECT count(*) FROM (SELECT store_id FROM store_feed WHERE store_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM store_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_feed))
UNION ALL
SELECT 'transaction_feed', (SELECT count(*) FROM transaction_feed), (SELECT count(*) FROM transaction_feed WHERE transaction_id IS NULL),
  (SELECT count(DISTINCT transaction_id) FROM transaction_feed),
  (SELECT count(*) FROM (SELECT transaction_id FROM transaction_feed WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM transaction_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_feed))
