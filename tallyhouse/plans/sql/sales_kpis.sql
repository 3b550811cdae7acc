SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
  CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
  CAST(sum(quantity) AS BIGINT) AS total_units_sold, count(DISTINCT customer_key) AS unique_customers,
  count(DISTINCT transaction_id) AS total_transactions,
  CAST(sum(discount_amount) AS DECIMAL(22,2)) AS total_discounts
FROM net_fact
