SELECT p.category, p.price_tier, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
  CAST(sum(f.quantity) AS BIGINT) AS units_sold,
  CAST(sum(f.discount_pct) AS DOUBLE) / count(f.discount_pct) * 100 AS avg_discount_pct
FROM net_fact f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.category, p.price_tier ORDER BY revenue DESC
