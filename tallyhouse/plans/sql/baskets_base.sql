, latest_basket AS (
  SELECT * FROM basket_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC) = 1
),
basket_lines AS (
  SELECT order_id, CAST(i AS INTEGER) AS line_no, customer_id, store_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
    lines[i].product_id AS product_id, TRY_CAST(trunc(TRY_CAST(lines[i].quantity AS DECIMAL(38,10))) AS INTEGER) AS quantity,
    TRY_CAST(lines[i].total_amount AS DECIMAL(12,2)) AS total_amount, lines[i].status AS status, lines[i].status = 'Returned' AS is_returned
  FROM (SELECT *, unnest(generate_series(1, len(lines))) AS i FROM latest_basket)
),
silver_baskets AS (
  SELECT * FROM basket_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND total_amount > 0
)
