SELECT category, price_tier, count(*) AS products,
  count(*) FILTER (WHERE gross_margin_pct < 0) AS negative_margin_products,
  CAST(sum(gross_margin_pct) AS DOUBLE) / count(gross_margin_pct) AS avg_margin_pct,
  min(gross_margin_pct) AS min_margin_pct, count(*) FILTER (WHERE in_stock = false) AS out_of_stock
FROM silver_products GROUP BY category, price_tier
