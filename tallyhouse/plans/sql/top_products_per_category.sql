, per_product AS (
  SELECT p.category, p.product_id, p.product_name, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
    CAST(sum(f.quantity) AS BIGINT) AS units
  FROM net_fact f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY p.category, p.product_id, p.product_name
)
SELECT category, CAST(rank_in_category AS INTEGER) AS rank_in_category, product_id, product_name, revenue, units
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC) AS rank_in_category
      FROM per_product) WHERE rank_in_category <= 5
