, delivered AS (
  SELECT 'customer_feed' AS table_name, source_file, [customer_id, first_name, last_name, email, city, segment, signup_date, is_active] AS business,
    [signup_date] AS dates, []::VARCHAR[] AS numbers, [is_active] AS flags, []::VARCHAR[] AS times FROM customer_feed
  UNION ALL
  SELECT 'customer_update_feed', source_file, [customer_id, first_name, last_name, email, city, segment, signup_date, is_active, update_date],
    [signup_date, update_date], []::VARCHAR[], [is_active], []::VARCHAR[] FROM customer_update_feed
  UNION ALL
  SELECT 'product_feed', source_file, [product_id, product_name, category, sub_category, unit_price, cost_price, supplier, in_stock],
    []::VARCHAR[], [unit_price, cost_price], [in_stock], []::VARCHAR[] FROM product_feed
  UNION ALL
  SELECT 'store_feed', source_file, [store_id, store_name, store_type, city, region, open_date],
    [open_date], []::VARCHAR[], []::VARCHAR[], []::VARCHAR[] FROM store_feed
  UNION ALL
  SELECT 'transaction_feed', source_file, [transaction_id, customer_id, product_id, store_id, transaction_date, transaction_time, quantity, unit_price, discount_pct, total_amount, payment_method, status, source_system],
    [transaction_date], [quantity, unit_price, discount_pct, total_amount], []::VARCHAR[], [transaction_time] FROM transaction_feed
  UNION ALL
  SELECT 'customer_deletion_feed', source_file, [customer_id, deleted_on],
    [deleted_on], []::VARCHAR[], []::VARCHAR[], []::VARCHAR[] FROM customer_deletion_feed
),
checked AS (
  SELECT table_name, source_file, len(list_filter(business, lambda v: v IS NULL)) = 0 AS complete,
    len(list_filter(dates, lambda v: v IS NOT NULL AND NOT (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL))) = 0
    AND len(list_filter(numbers, lambda v: v IS NOT NULL AND TRY_CAST(v AS DECIMAL(38,10)) IS NULL)) = 0
    AND len(list_filter(flags, lambda v: v IS NOT NULL AND lower(trim(v)) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'))) = 0
    AND len(list_filter(times, lambda v: v IS NOT NULL AND NOT (regexp_full_match(v, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime('2000-01-01 ' || v, '%Y-%m-%d %H:%M:%S') IS NOT NULL))) = 0 AS valid
  FROM delivered
)
SELECT table_name, source_file, count(*) AS rows, count(*) FILTER (complete) AS complete_rows, count(*) FILTER (valid) AS valid_rows,
  count(*) FILTER (complete AND valid) AS clean_rows, (count(*) FILTER (complete AND valid) * 20000 + count(*)) // (2 * count(*)) / 100 AS quality_pct
FROM checked GROUP BY table_name, source_file
