SELECT year_month, store_type, count(*) AS orders, avg(n) AS avg_lines, avg(units) AS avg_units, avg(CAST(amount AS DOUBLE)) AS avg_order_value,
  count(*) FILTER (returned > 0) AS orders_with_return, count(*) FILTER (returned = n) AS fully_returned_orders,
  (count(*) FILTER (returned > 0) * 20000 + count(*)) // (2 * count(*)) / 100 AS return_rate_pct
FROM (SELECT order_id, strftime(any_value(order_date), '%Y-%m') AS year_month, any_value(store_id) AS store_id, count(*) AS n,
        sum(quantity) AS units, sum(total_amount) AS amount, count(*) FILTER (is_returned) AS returned
      FROM silver_baskets GROUP BY order_id)
LEFT JOIN (SELECT store_id, store_type FROM silver_stores) USING (store_id)
GROUP BY year_month, store_type
