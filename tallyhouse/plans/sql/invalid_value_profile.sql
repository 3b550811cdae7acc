, failing AS (
  SELECT 'customer_feed' AS table_name, 'signup_date' AS column_name, source_file, v FROM (SELECT source_file, signup_date AS v FROM customer_feed) WHERE v IS NOT NULL AND NOT (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'is_active' AS column_name, source_file, v FROM (SELECT source_file, is_active AS v FROM customer_feed) WHERE v IS NOT NULL AND NOT lower(trim(v)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
  UNION ALL
  SELECT 'product_feed' AS table_name, 'unit_price' AS column_name, source_file, v FROM (SELECT source_file, unit_price AS v FROM product_feed) WHERE v IS NOT NULL AND NOT TRY_CAST(v AS DECIMAL(38,10)) IS NOT NULL
  UNION ALL
  SELECT 'product_feed' AS table_name, 'cost_price' AS column_name, source_file, v FROM (SELECT source_file, cost_price AS v FROM product_feed) WHERE v IS NOT NULL AND NOT TRY_CAST(v AS DECIMAL(38,10)) IS NOT NULL
  UNION ALL
  SELECT 'product_feed' AS table_name, 'in_stock' AS column_name, source_file, v FROM (SELECT source_file, in_stock AS v FROM product_feed) WHERE v IS NOT NULL AND NOT lower(trim(v)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
  UNION ALL
  SELECT 'store_feed' AS table_name, 'open_date' AS column_name, source_file, v FROM (SELECT source_file, open_date AS v FROM store_feed) WHERE v IS NOT NULL AND NOT (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'transaction_date' AS column_name, source_file, v FROM (SELECT source_file, transaction_date AS v FROM transaction_feed) WHERE v IS NOT NULL AND NOT (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'transaction_time' AS column_name, source_file, v FROM (SELECT source_file, transaction_time AS v FROM transaction_feed) WHERE v IS NOT NULL AND NOT (regexp_full_match(v, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime('2000-01-01 ' || v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'quantity' AS column_name, source_file, v FROM (SELECT source_file, quantity AS v FROM transaction_feed) WHERE v IS NOT NULL AND NOT TRY_CAST(v AS DECIMAL(38,10)) IS NOT NULL
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'unit_price' AS column_name, source_file, v FROM (SELECT source_file, unit_price AS v FROM transaction_feed) WHERE v IS NOT NULL AND NOT TRY_CAST(v AS DECIMAL(38,10)) IS NOT NULL
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'discount_pct' AS column_name, source_file, v FROM (SELECT source_file, discount_pct AS v FROM transaction_feed) WHERE v IS NOT NULL AND NOT TRY_CAST(v AS DECIMAL(38,10)) IS NOT NULL
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'total_amount' AS column_name, source_file, v FROM (SELECT source_file, total_amount AS v FROM transaction_feed) WHERE v IS NOT NULL AND NOT TRY_CAST(v AS DECIMAL(38,10)) IS NOT NULL
)
SELECT table_name, column_name, source_file, count(*) AS invalid,
  list_slice(list_sort(list_distinct(list(v))), 1, 3) AS examples
FROM failing GROUP BY table_name, column_name, source_file
