SELECT p.category, count(*) AS total_transactions, count(*) FILTER (WHERE f.is_returned) AS returned,
  CAST(CAST((2 * 10000 * count(*) FILTER (WHERE f.is_returned) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01
       AS DECIMAL(5,2)) AS return_rate_pct
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.category ORDER BY return_rate_pct DESC
