, versions AS (
  SELECT DISTINCT product_id, received_at, source_file, TRY_CAST(unit_price AS DECIMAL(10,2)) AS unit_price
  FROM product_feed WHERE product_id IS NOT NULL
),
ordered AS (
  SELECT *, lag(unit_price) OVER w AS old_price, lag(1) OVER w AS has_prev
  FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY received_at, source_file)
)
SELECT product_id, received_at, source_file, old_price, unit_price AS new_price
FROM ordered WHERE has_prev IS NOT NULL AND unit_price IS DISTINCT FROM old_price
