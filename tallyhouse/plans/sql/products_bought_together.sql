,
bought AS (SELECT DISTINCT order_id, product_id FROM silver_baskets),
product_orders AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b, orders_together / a.n AS confidence_a_to_b,
  orders_together / b.n AS confidence_b_to_a, orders_together * (SELECT count(DISTINCT order_id) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN product_orders a ON a.product_id = product_a JOIN product_orders b ON b.product_id = product_b
