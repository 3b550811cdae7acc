SELECT p.category, count(*) AS lines, count(*) FILTER (WHERE f.discount_pct > 0) AS discounted_lines,
  CAST(sum(f.gross_revenue) AS DECIMAL(22,2)) AS gross, CAST(sum(f.discount_amount) AS DECIMAL(22,2)) AS discounts,
  CASE WHEN sum(f.gross_revenue) <> 0 THEN CAST(sum(f.discount_amount) * 100 AS DOUBLE) / CAST(sum(f.gross_revenue) AS DOUBLE) END AS discount_share_pct
FROM net_fact f JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.category
