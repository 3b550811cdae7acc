SELECT s.region, p.category, f.txn_year,
  CAST(grouping(s.region) + grouping(p.category) + grouping(f.txn_year) AS INTEGER) AS level,
  CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS transactions
FROM net_fact f JOIN dim_store s ON f.store_key = s.store_key JOIN dim_product p ON f.product_key = p.product_key
GROUP BY ROLLUP (s.region, p.category, f.txn_year)
