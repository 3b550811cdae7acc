, column_stats AS (
  SELECT 'customer_feed' AS table_name, 'customer_id' AS column_name, 1 AS ordinal,
    count(customer_id) AS non_null,
    count(customer_id) FILTER (WHERE lower(customer_id) NOT IN ('true', 'false')) AS bad_boolean,
    count(customer_id) FILTER (WHERE NOT (regexp_full_match(customer_id, '[+-]?[0-9]+') AND TRY_CAST(customer_id AS INTEGER) IS NOT NULL)) AS bad_int,
    count(customer_id) FILTER (WHERE NOT (regexp_full_match(customer_id, '[+-]?[0-9]+') AND TRY_CAST(customer_id AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(customer_id) FILTER (WHERE NOT regexp_full_match(customer_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(customer_id) FILTER (WHERE NOT (regexp_full_match(customer_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(customer_id, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'first_name' AS column_name, 2 AS ordinal,
    count(first_name) AS non_null,
    count(first_name) FILTER (WHERE lower(first_name) NOT IN ('true', 'false')) AS bad_boolean,
    count(first_name) FILTER (WHERE NOT (regexp_full_match(first_name, '[+-]?[0-9]+') AND TRY_CAST(first_name AS INTEGER) IS NOT NULL)) AS bad_int,
    count(first_name) FILTER (WHERE NOT (regexp_full_match(first_name, '[+-]?[0-9]+') AND TRY_CAST(first_name AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(first_name) FILTER (WHERE NOT regexp_full_match(first_name, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(first_name) FILTER (WHERE NOT (regexp_full_match(first_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(first_name, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'last_name' AS column_name, 3 AS ordinal,
    count(last_name) AS non_null,
    count(last_name) FILTER (WHERE lower(last_name) NOT IN ('true', 'false')) AS bad_boolean,
    count(last_name) FILTER (WHERE NOT (regexp_full_match(last_name, '[+-]?[0-9]+') AND TRY_CAST(last_name AS INTEGER) IS NOT NULL)) AS bad_int,
    count(last_name) FILTER (WHERE NOT (regexp_full_match(last_name, '[+-]?[0-9]+') AND TRY_CAST(last_name AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(last_name) FILTER (WHERE NOT regexp_full_match(last_name, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(last_name) FILTER (WHERE NOT (regexp_full_match(last_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(last_name, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'email' AS column_name, 4 AS ordinal,
    count(email) AS non_null,
    count(email) FILTER (WHERE lower(email) NOT IN ('true', 'false')) AS bad_boolean,
    count(email) FILTER (WHERE NOT (regexp_full_match(email, '[+-]?[0-9]+') AND TRY_CAST(email AS INTEGER) IS NOT NULL)) AS bad_int,
    count(email) FILTER (WHERE NOT (regexp_full_match(email, '[+-]?[0-9]+') AND TRY_CAST(email AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(email) FILTER (WHERE NOT regexp_full_match(email, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(email) FILTER (WHERE NOT (regexp_full_match(email, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(email, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'city' AS column_name, 5 AS ordinal,
    count(city) AS non_null,
    count(city) FILTER (WHERE lower(city) NOT IN ('true', 'false')) AS bad_boolean,
    count(city) FILTER (WHERE NOT (regexp_full_match(city, '[+-]?[0-9]+') AND TRY_CAST(city AS INTEGER) IS NOT NULL)) AS bad_int,
    count(city) FILTER (WHERE NOT (regexp_full_match(city, '[+-]?[0-9]+') AND TRY_CAST(city AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(city) FILTER (WHERE NOT regexp_full_match(city, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(city) FILTER (WHERE NOT (regexp_full_match(city, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(city, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'segment' AS column_name, 6 AS ordinal,
    count(segment) AS non_null,
    count(segment) FILTER (WHERE lower(segment) NOT IN ('true', 'false')) AS bad_boolean,
    count(segment) FILTER (WHERE NOT (regexp_full_match(segment, '[+-]?[0-9]+') AND TRY_CAST(segment AS INTEGER) IS NOT NULL)) AS bad_int,
    count(segment) FILTER (WHERE NOT (regexp_full_match(segment, '[+-]?[0-9]+') AND TRY_CAST(segment AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(segment) FILTER (WHERE NOT regexp_full_match(segment, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(segment) FILTER (WHERE NOT (regexp_full_match(segment, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(segment, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'signup_date' AS column_name, 7 AS ordinal,
    count(signup_date) AS non_null,
    count(signup_date) FILTER (WHERE lower(signup_date) NOT IN ('true', 'false')) AS bad_boolean,
    count(signup_date) FILTER (WHERE NOT (regexp_full_match(signup_date, '[+-]?[0-9]+') AND TRY_CAST(signup_date AS INTEGER) IS NOT NULL)) AS bad_int,
    count(signup_date) FILTER (WHERE NOT (regexp_full_match(signup_date, '[+-]?[0-9]+') AND TRY_CAST(signup_date AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(signup_date) FILTER (WHERE NOT regexp_full_match(signup_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(signup_date) FILTER (WHERE NOT (regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(signup_date, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'is_active' AS column_name, 8 AS ordinal,
    count(is_active) AS non_null,
    count(is_active) FILTER (WHERE lower(is_active) NOT IN ('true', 'false')) AS bad_boolean,
    count(is_active) FILTER (WHERE NOT (regexp_full_match(is_active, '[+-]?[0-9]+') AND TRY_CAST(is_active AS INTEGER) IS NOT NULL)) AS bad_int,
    count(is_active) FILTER (WHERE NOT (regexp_full_match(is_active, '[+-]?[0-9]+') AND TRY_CAST(is_active AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(is_active) FILTER (WHERE NOT regexp_full_match(is_active, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(is_active) FILTER (WHERE NOT (regexp_full_match(is_active, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(is_active, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'source_file' AS column_name, 9 AS ordinal,
    count(source_file) AS non_null,
    count(source_file) FILTER (WHERE lower(source_file) NOT IN ('true', 'false')) AS bad_boolean,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS INTEGER) IS NOT NULL)) AS bad_int,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(source_file) FILTER (WHERE NOT regexp_full_match(source_file, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(source_file, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'customer_id' AS column_name, 1 AS ordinal,
    count(customer_id) AS non_null,
    count(customer_id) FILTER (WHERE lower(customer_id) NOT IN ('true', 'false')) AS bad_boolean,
    count(customer_id) FILTER (WHERE NOT (regexp_full_match(customer_id, '[+-]?[0-9]+') AND TRY_CAST(customer_id AS INTEGER) IS NOT NULL)) AS bad_int,
    count(customer_id) FILTER (WHERE NOT (regexp_full_match(customer_id, '[+-]?[0-9]+') AND TRY_CAST(customer_id AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(customer_id) FILTER (WHERE NOT regexp_full_match(customer_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(customer_id) FILTER (WHERE NOT (regexp_full_match(customer_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(customer_id, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'first_name' AS column_name, 2 AS ordinal,
    count(first_name) AS non_null,
    count(first_name) FILTER (WHERE lower(first_name) NOT IN ('true', 'false')) AS bad_boolean,
    count(first_name) FILTER (WHERE NOT (regexp_full_match(first_name, '[+-]?[0-9]+') AND TRY_CAST(first_name AS INTEGER) IS NOT NULL)) AS bad_int,
    count(first_name) FILTER (WHERE NOT (regexp_full_match(first_name, '[+-]?[0-9]+') AND TRY_CAST(first_name AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(first_name) FILTER (WHERE NOT regexp_full_match(first_name, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(first_name) FILTER (WHERE NOT (regexp_full_match(first_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(first_name, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'last_name' AS column_name, 3 AS ordinal,
    count(last_name) AS non_null,
    count(last_name) FILTER (WHERE lower(last_name) NOT IN ('true', 'false')) AS bad_boolean,
    count(last_name) FILTER (WHERE NOT (regexp_full_match(last_name, '[+-]?[0-9]+') AND TRY_CAST(last_name AS INTEGER) IS NOT NULL)) AS bad_int,
    count(last_name) FILTER (WHERE NOT (regexp_full_match(last_name, '[+-]?[0-9]+') AND TRY_CAST(last_name AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(last_name) FILTER (WHERE NOT regexp_full_match(last_name, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(last_name) FILTER (WHERE NOT (regexp_full_match(last_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(last_name, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'email' AS column_name, 4 AS ordinal,
    count(email) AS non_null,
    count(email) FILTER (WHERE lower(email) NOT IN ('true', 'false')) AS bad_boolean,
    count(email) FILTER (WHERE NOT (regexp_full_match(email, '[+-]?[0-9]+') AND TRY_CAST(email AS INTEGER) IS NOT NULL)) AS bad_int,
    count(email) FILTER (WHERE NOT (regexp_full_match(email, '[+-]?[0-9]+') AND TRY_CAST(email AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(email) FILTER (WHERE NOT regexp_full_match(email, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(email) FILTER (WHERE NOT (regexp_full_match(email, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(email, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'city' AS column_name, 5 AS ordinal,
    count(city) AS non_null,
    count(city) FILTER (WHERE lower(city) NOT IN ('true', 'false')) AS bad_boolean,
    count(city) FILTER (WHERE NOT (regexp_full_match(city, '[+-]?[0-9]+') AND TRY_CAST(city AS INTEGER) IS NOT NULL)) AS bad_int,
    count(city) FILTER (WHERE NOT (regexp_full_match(city, '[+-]?[0-9]+') AND TRY_CAST(city AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(city) FILTER (WHERE NOT regexp_full_match(city, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(city) FILTER (WHERE NOT (regexp_full_match(city, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(city, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'segment' AS column_name, 6 AS ordinal,
    count(segment) AS non_null,
    count(segment) FILTER (WHERE lower(segment) NOT IN ('true', 'false')) AS bad_boolean,
    count(segment) FILTER (WHERE NOT (regexp_full_match(segment, '[+-]?[0-9]+') AND TRY_CAST(segment AS INTEGER) IS NOT NULL)) AS bad_int,
    count(segment) FILTER (WHERE NOT (regexp_full_match(segment, '[+-]?[0-9]+') AND TRY_CAST(segment AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(segment) FILTER (WHERE NOT regexp_full_match(segment, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(segment) FILTER (WHERE NOT (regexp_full_match(segment, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(segment, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'signup_date' AS column_name, 7 AS ordinal,
    count(signup_date) AS non_null,
    count(signup_date) FILTER (WHERE lower(signup_date) NOT IN ('true', 'false')) AS bad_boolean,
    count(signup_date) FILTER (WHERE NOT (regexp_full_match(signup_date, '[+-]?[0-9]+') AND TRY_CAST(signup_date AS INTEGER) IS NOT NULL)) AS bad_int,
    count(signup_date) FILTER (WHERE NOT (regexp_full_match(signup_date, '[+-]?[0-9]+') AND TRY_CAST(signup_date AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(signup_date) FILTER (WHERE NOT regexp_full_match(signup_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(signup_date) FILTER (WHERE NOT (regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(signup_date, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'is_active' AS column_name, 8 AS ordinal,
    count(is_active) AS non_null,
    count(is_active) FILTER (WHERE lower(is_active) NOT IN ('true', 'false')) AS bad_boolean,
    count(is_active) FILTER (WHERE NOT (regexp_full_match(is_active, '[+-]?[0-9]+') AND TRY_CAST(is_active AS INTEGER) IS NOT NULL)) AS bad_int,
    count(is_active) FILTER (WHERE NOT (regexp_full_match(is_active, '[+-]?[0-9]+') AND TRY_CAST(is_active AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(is_active) FILTER (WHERE NOT regexp_full_match(is_active, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(is_active) FILTER (WHERE NOT (regexp_full_match(is_active, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(is_active, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'update_date' AS column_name, 9 AS ordinal,
    count(update_date) AS non_null,
    count(update_date) FILTER (WHERE lower(update_date) NOT IN ('true', 'false')) AS bad_boolean,
    count(update_date) FILTER (WHERE NOT (regexp_full_match(update_date, '[+-]?[0-9]+') AND TRY_CAST(update_date AS INTEGER) IS NOT NULL)) AS bad_int,
    count(update_date) FILTER (WHERE NOT (regexp_full_match(update_date, '[+-]?[0-9]+') AND TRY_CAST(update_date AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(update_date) FILTER (WHERE NOT regexp_full_match(update_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(update_date) FILTER (WHERE NOT (regexp_full_match(update_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(update_date, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'customer_update_feed' AS table_name, 'source_file' AS column_name, 10 AS ordinal,
    count(source_file) AS non_null,
    count(source_file) FILTER (WHERE lower(source_file) NOT IN ('true', 'false')) AS bad_boolean,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS INTEGER) IS NOT NULL)) AS bad_int,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(source_file) FILTER (WHERE NOT regexp_full_match(source_file, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(source_file, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM customer_update_feed
  UNION ALL
  SELECT 'product_feed' AS table_name, 'product_id' AS column_name, 1 AS ordinal,
    count(product_id) AS non_null,
    count(product_id) FILTER (WHERE lower(product_id) NOT IN ('true', 'false')) AS bad_boolean,
    count(product_id) FILTER (WHERE NOT (regexp_full_match(product_id, '[+-]?[0-9]+') AND TRY_CAST(product_id AS INTEGER) IS NOT NULL)) AS bad_int,
    count(product_id) FILTER (WHERE NOT (regexp_full_match(product_id, '[+-]?[0-9]+') AND TRY_CAST(product_id AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(product_id) FILTER (WHERE NOT regexp_full_match(product_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(product_id) FILTER (WHERE NOT (regexp_full_match(product_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(product_id, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM product_feed
  UNION ALL
  SELECT 'product_feed' AS table_name, 'product_name' AS column_name, 2 AS ordinal,
    count(product_name) AS non_null,
    count(product_name) FILTER (WHERE lower(product_name) NOT IN ('true', 'false')) AS bad_boolean,
    count(product_name) FILTER (WHERE NOT (regexp_full_match(product_name, '[+-]?[0-9]+') AND TRY_CAST(product_name AS INTEGER) IS NOT NULL)) AS bad_int,
    count(product_name) FILTER (WHERE NOT (regexp_full_match(product_name, '[+-]?[0-9]+') AND TRY_CAST(product_name AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(product_name) FILTER (WHERE NOT regexp_full_match(product_name, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(product_name) FILTER (WHERE NOT (regexp_full_match(product_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(product_name, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM product_feed
  UNION ALL
  SELECT 'product_feed' AS table_name, 'category' AS column_name, 3 AS ordinal,
    count(category) AS non_null,
    count(category) FILTER (WHERE lower(category) NOT IN ('true', 'false')) AS bad_boolean,
    count(category) FILTER (WHERE NOT (regexp_full_match(category, '[+-]?[0-9]+') AND TRY_CAST(category AS INTEGER) IS NOT NULL)) AS bad_int,
    count(category) FILTER (WHERE NOT (regexp_full_match(category, '[+-]?[0-9]+') AND TRY_CAST(category AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(category) FILTER (WHERE NOT regexp_full_match(category, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(category) FILTER (WHERE NOT (regexp_full_match(category, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(category, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM product_feed
  UNION ALL
  SELECT 'product_feed' AS table_name, 'sub_category' AS column_name, 4 AS ordinal,
    count(sub_category) AS non_null,
    count(sub_category) FILTER (WHERE lower(sub_category) NOT IN ('true', 'false')) AS bad_boolean,
    count(sub_category) FILTER (WHERE NOT (regexp_full_match(sub_category, '[+-]?[0-9]+') AND TRY_CAST(sub_category AS INTEGER) IS NOT NULL)) AS bad_int,
    count(sub_category) FILTER (WHERE NOT (regexp_full_match(sub_category, '[+-]?[0-9]+') AND TRY_CAST(sub_category AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(sub_category) FILTER (WHERE NOT regexp_full_match(sub_category, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(sub_category) FILTER (WHERE NOT (regexp_full_match(sub_category, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sub_category, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM product_feed
  UNION ALL
  SELECT 'product_feed' AS table_name, 'unit_price' AS column_name, 5 AS ordinal,
    count(unit_price) AS non_null,
    count(unit_price) FILTER (WHERE lower(unit_price) NOT IN ('true', 'false')) AS bad_boolean,
    count(unit_price) FILTER (WHERE NOT (regexp_full_match(unit_price, '[+-]?[0-9]+') AND TRY_CAST(unit_price AS INTEGER) IS NOT NULL)) AS bad_int,
    count(unit_price) FILTER (WHERE NOT (regexp_full_match(unit_price, '[+-]?[0-9]+') AND TRY_CAST(unit_price AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(unit_price) FILTER (WHERE NOT regexp_full_match(unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(unit_price) FILTER (WHERE NOT (regexp_full_match(unit_price, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(unit_price, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM product_feed
  UNION ALL
  SELECT 'product_feed' AS table_name, 'cost_price' AS column_name, 6 AS ordinal,
    count(cost_price) AS non_null,
    count(cost_price) FILTER (WHERE lower(cost_price) NOT IN ('true', 'false')) AS bad_boolean,
    count(cost_price) FILTER (WHERE NOT (regexp_full_match(cost_price, '[+-]?[0-9]+') AND TRY_CAST(cost_price AS INTEGER) IS NOT NULL)) AS bad_int,
    count(cost_price) FILTER (WHERE NOT (regexp_full_match(cost_price, '[+-]?[0-9]+') AND TRY_CAST(cost_price AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(cost_price) FILTER (WHERE NOT regexp_full_match(cost_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(cost_price) FILTER (WHERE NOT (regexp_full_match(cost_price, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(cost_price, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM product_feed
  UNION ALL
  SELECT 'product_feed' AS table_name, 'supplier' AS column_name, 7 AS ordinal,
    count(supplier) AS non_null,
    count(supplier) FILTER (WHERE lower(supplier) NOT IN ('true', 'false')) AS bad_boolean,
    count(supplier) FILTER (WHERE NOT (regexp_full_match(supplier, '[+-]?[0-9]+') AND TRY_CAST(supplier AS INTEGER) IS NOT NULL)) AS bad_int,
    count(supplier) FILTER (WHERE NOT (regexp_full_match(supplier, '[+-]?[0-9]+') AND TRY_CAST(supplier AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(supplier) FILTER (WHERE NOT regexp_full_match(supplier, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(supplier) FILTER (WHERE NOT (regexp_full_match(supplier, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(supplier, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM product_feed
  UNION ALL
  SELECT 'product_feed' AS table_name, 'in_stock' AS column_name, 8 AS ordinal,
    count(in_stock) AS non_null,
    count(in_stock) FILTER (WHERE lower(in_stock) NOT IN ('true', 'false')) AS bad_boolean,
    count(in_stock) FILTER (WHERE NOT (regexp_full_match(in_stock, '[+-]?[0-9]+') AND TRY_CAST(in_stock AS INTEGER) IS NOT NULL)) AS bad_int,
    count(in_stock) FILTER (WHERE NOT (regexp_full_match(in_stock, '[+-]?[0-9]+') AND TRY_CAST(in_stock AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(in_stock) FILTER (WHERE NOT regexp_full_match(in_stock, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(in_stock) FILTER (WHERE NOT (regexp_full_match(in_stock, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(in_stock, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM product_feed
  UNION ALL
  SELECT 'product_feed' AS table_name, 'source_file' AS column_name, 9 AS ordinal,
    count(source_file) AS non_null,
    count(source_file) FILTER (WHERE lower(source_file) NOT IN ('true', 'false')) AS bad_boolean,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS INTEGER) IS NOT NULL)) AS bad_int,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(source_file) FILTER (WHERE NOT regexp_full_match(source_file, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(source_file, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM product_feed
  UNION ALL
  SELECT 'store_feed' AS table_name, 'store_id' AS column_name, 1 AS ordinal,
    count(store_id) AS non_null,
    count(store_id) FILTER (WHERE lower(store_id) NOT IN ('true', 'false')) AS bad_boolean,
    count(store_id) FILTER (WHERE NOT (regexp_full_match(store_id, '[+-]?[0-9]+') AND TRY_CAST(store_id AS INTEGER) IS NOT NULL)) AS bad_int,
    count(store_id) FILTER (WHERE NOT (regexp_full_match(store_id, '[+-]?[0-9]+') AND TRY_CAST(store_id AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(store_id) FILTER (WHERE NOT regexp_full_match(store_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(store_id) FILTER (WHERE NOT (regexp_full_match(store_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(store_id, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM store_feed
  UNION ALL
  SELECT 'store_feed' AS table_name, 'store_name' AS column_name, 2 AS ordinal,
    count(store_name) AS non_null,
    count(store_name) FILTER (WHERE lower(store_name) NOT IN ('true', 'false')) AS bad_boolean,
    count(store_name) FILTER (WHERE NOT (regexp_full_match(store_name, '[+-]?[0-9]+') AND TRY_CAST(store_name AS INTEGER) IS NOT NULL)) AS bad_int,
    count(store_name) FILTER (WHERE NOT (regexp_full_match(store_name, '[+-]?[0-9]+') AND TRY_CAST(store_name AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(store_name) FILTER (WHERE NOT regexp_full_match(store_name, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(store_name) FILTER (WHERE NOT (regexp_full_match(store_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(store_name, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM store_feed
  UNION ALL
  SELECT 'store_feed' AS table_name, 'store_type' AS column_name, 3 AS ordinal,
    count(store_type) AS non_null,
    count(store_type) FILTER (WHERE lower(store_type) NOT IN ('true', 'false')) AS bad_boolean,
    count(store_type) FILTER (WHERE NOT (regexp_full_match(store_type, '[+-]?[0-9]+') AND TRY_CAST(store_type AS INTEGER) IS NOT NULL)) AS bad_int,
    count(store_type) FILTER (WHERE NOT (regexp_full_match(store_type, '[+-]?[0-9]+') AND TRY_CAST(store_type AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(store_type) FILTER (WHERE NOT regexp_full_match(store_type, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(store_type) FILTER (WHERE NOT (regexp_full_match(store_type, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(store_type, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM store_feed
  UNION ALL
  SELECT 'store_feed' AS table_name, 'city' AS column_name, 4 AS ordinal,
    count(city) AS non_null,
    count(city) FILTER (WHERE lower(city) NOT IN ('true', 'false')) AS bad_boolean,
    count(city) FILTER (WHERE NOT (regexp_full_match(city, '[+-]?[0-9]+') AND TRY_CAST(city AS INTEGER) IS NOT NULL)) AS bad_int,
    count(city) FILTER (WHERE NOT (regexp_full_match(city, '[+-]?[0-9]+') AND TRY_CAST(city AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(city) FILTER (WHERE NOT regexp_full_match(city, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(city) FILTER (WHERE NOT (regexp_full_match(city, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(city, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM store_feed
  UNION ALL
  SELECT 'store_feed' AS table_name, 'region' AS column_name, 5 AS ordinal,
    count(region) AS non_null,
    count(region) FILTER (WHERE lower(region) NOT IN ('true', 'false')) AS bad_boolean,
    count(region) FILTER (WHERE NOT (regexp_full_match(region, '[+-]?[0-9]+') AND TRY_CAST(region AS INTEGER) IS NOT NULL)) AS bad_int,
    count(region) FILTER (WHERE NOT (regexp_full_match(region, '[+-]?[0-9]+') AND TRY_CAST(region AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(region) FILTER (WHERE NOT regexp_full_match(region, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(region) FILTER (WHERE NOT (regexp_full_match(region, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(region, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM store_feed
  UNION ALL
  SELECT 'store_feed' AS table_name, 'open_date' AS column_name, 6 AS ordinal,
    count(open_date) AS non_null,
    count(open_date) FILTER (WHERE lower(open_date) NOT IN ('true', 'false')) AS bad_boolean,
    count(open_date) FILTER (WHERE NOT (regexp_full_match(open_date, '[+-]?[0-9]+') AND TRY_CAST(open_date AS INTEGER) IS NOT NULL)) AS bad_int,
    count(open_date) FILTER (WHERE NOT (regexp_full_match(open_date, '[+-]?[0-9]+') AND TRY_CAST(open_date AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(open_date) FILTER (WHERE NOT regexp_full_match(open_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(open_date) FILTER (WHERE NOT (regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(open_date, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM store_feed
  UNION ALL
  SELECT 'store_feed' AS table_name, 'source_file' AS column_name, 7 AS ordinal,
    count(source_file) AS non_null,
    count(source_file) FILTER (WHERE lower(source_file) NOT IN ('true', 'false')) AS bad_boolean,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS INTEGER) IS NOT NULL)) AS bad_int,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(source_file) FILTER (WHERE NOT regexp_full_match(source_file, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(source_file, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM store_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'transaction_id' AS column_name, 1 AS ordinal,
    count(transaction_id) AS non_null,
    count(transaction_id) FILTER (WHERE lower(transaction_id) NOT IN ('true', 'false')) AS bad_boolean,
    count(transaction_id) FILTER (WHERE NOT (regexp_full_match(transaction_id, '[+-]?[0-9]+') AND TRY_CAST(transaction_id AS INTEGER) IS NOT NULL)) AS bad_int,
    count(transaction_id) FILTER (WHERE NOT (regexp_full_match(transaction_id, '[+-]?[0-9]+') AND TRY_CAST(transaction_id AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(transaction_id) FILTER (WHERE NOT regexp_full_match(transaction_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(transaction_id) FILTER (WHERE NOT (regexp_full_match(transaction_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(transaction_id, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'customer_id' AS column_name, 2 AS ordinal,
    count(customer_id) AS non_null,
    count(customer_id) FILTER (WHERE lower(customer_id) NOT IN ('true', 'false')) AS bad_boolean,
    count(customer_id) FILTER (WHERE NOT (regexp_full_match(customer_id, '[+-]?[0-9]+') AND TRY_CAST(customer_id AS INTEGER) IS NOT NULL)) AS bad_int,
    count(customer_id) FILTER (WHERE NOT (regexp_full_match(customer_id, '[+-]?[0-9]+') AND TRY_CAST(customer_id AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(customer_id) FILTER (WHERE NOT regexp_full_match(customer_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(customer_id) FILTER (WHERE NOT (regexp_full_match(customer_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(customer_id, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'product_id' AS column_name, 3 AS ordinal,
    count(product_id) AS non_null,
    count(product_id) FILTER (WHERE lower(product_id) NOT IN ('true', 'false')) AS bad_boolean,
    count(product_id) FILTER (WHERE NOT (regexp_full_match(product_id, '[+-]?[0-9]+') AND TRY_CAST(product_id AS INTEGER) IS NOT NULL)) AS bad_int,
    count(product_id) FILTER (WHERE NOT (regexp_full_match(product_id, '[+-]?[0-9]+') AND TRY_CAST(product_id AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(product_id) FILTER (WHERE NOT regexp_full_match(product_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(product_id) FILTER (WHERE NOT (regexp_full_match(product_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(product_id, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'store_id' AS column_name, 4 AS ordinal,
    count(store_id) AS non_null,
    count(store_id) FILTER (WHERE lower(store_id) NOT IN ('true', 'false')) AS bad_boolean,
    count(store_id) FILTER (WHERE NOT (regexp_full_match(store_id, '[+-]?[0-9]+') AND TRY_CAST(store_id AS INTEGER) IS NOT NULL)) AS bad_int,
    count(store_id) FILTER (WHERE NOT (regexp_full_match(store_id, '[+-]?[0-9]+') AND TRY_CAST(store_id AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(store_id) FILTER (WHERE NOT regexp_full_match(store_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(store_id) FILTER (WHERE NOT (regexp_full_match(store_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(store_id, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'transaction_date' AS column_name, 5 AS ordinal,
    count(transaction_date) AS non_null,
    count(transaction_date) FILTER (WHERE lower(transaction_date) NOT IN ('true', 'false')) AS bad_boolean,
    count(transaction_date) FILTER (WHERE NOT (regexp_full_match(transaction_date, '[+-]?[0-9]+') AND TRY_CAST(transaction_date AS INTEGER) IS NOT NULL)) AS bad_int,
    count(transaction_date) FILTER (WHERE NOT (regexp_full_match(transaction_date, '[+-]?[0-9]+') AND TRY_CAST(transaction_date AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(transaction_date) FILTER (WHERE NOT regexp_full_match(transaction_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(transaction_date) FILTER (WHERE NOT (regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'transaction_time' AS column_name, 6 AS ordinal,
    count(transaction_time) AS non_null,
    count(transaction_time) FILTER (WHERE lower(transaction_time) NOT IN ('true', 'false')) AS bad_boolean,
    count(transaction_time) FILTER (WHERE NOT (regexp_full_match(transaction_time, '[+-]?[0-9]+') AND TRY_CAST(transaction_time AS INTEGER) IS NOT NULL)) AS bad_int,
    count(transaction_time) FILTER (WHERE NOT (regexp_full_match(transaction_time, '[+-]?[0-9]+') AND TRY_CAST(transaction_time AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(transaction_time) FILTER (WHERE NOT regexp_full_match(transaction_time, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(transaction_time) FILTER (WHERE NOT (regexp_full_match(transaction_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(transaction_time, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'quantity' AS column_name, 7 AS ordinal,
    count(quantity) AS non_null,
    count(quantity) FILTER (WHERE lower(quantity) NOT IN ('true', 'false')) AS bad_boolean,
    count(quantity) FILTER (WHERE NOT (regexp_full_match(quantity, '[+-]?[0-9]+') AND TRY_CAST(quantity AS INTEGER) IS NOT NULL)) AS bad_int,
    count(quantity) FILTER (WHERE NOT (regexp_full_match(quantity, '[+-]?[0-9]+') AND TRY_CAST(quantity AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(quantity) FILTER (WHERE NOT regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(quantity) FILTER (WHERE NOT (regexp_full_match(quantity, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(quantity, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'unit_price' AS column_name, 8 AS ordinal,
    count(unit_price) AS non_null,
    count(unit_price) FILTER (WHERE lower(unit_price) NOT IN ('true', 'false')) AS bad_boolean,
    count(unit_price) FILTER (WHERE NOT (regexp_full_match(unit_price, '[+-]?[0-9]+') AND TRY_CAST(unit_price AS INTEGER) IS NOT NULL)) AS bad_int,
    count(unit_price) FILTER (WHERE NOT (regexp_full_match(unit_price, '[+-]?[0-9]+') AND TRY_CAST(unit_price AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(unit_price) FILTER (WHERE NOT regexp_full_match(unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(unit_price) FILTER (WHERE NOT (regexp_full_match(unit_price, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(unit_price, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'discount_pct' AS column_name, 9 AS ordinal,
    count(discount_pct) AS non_null,
    count(discount_pct) FILTER (WHERE lower(discount_pct) NOT IN ('true', 'false')) AS bad_boolean,
    count(discount_pct) FILTER (WHERE NOT (regexp_full_match(discount_pct, '[+-]?[0-9]+') AND TRY_CAST(discount_pct AS INTEGER) IS NOT NULL)) AS bad_int,
    count(discount_pct) FILTER (WHERE NOT (regexp_full_match(discount_pct, '[+-]?[0-9]+') AND TRY_CAST(discount_pct AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(discount_pct) FILTER (WHERE NOT regexp_full_match(discount_pct, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(discount_pct) FILTER (WHERE NOT (regexp_full_match(discount_pct, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(discount_pct, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'total_amount' AS column_name, 10 AS ordinal,
    count(total_amount) AS non_null,
    count(total_amount) FILTER (WHERE lower(total_amount) NOT IN ('true', 'false')) AS bad_boolean,
    count(total_amount) FILTER (WHERE NOT (regexp_full_match(total_amount, '[+-]?[0-9]+') AND TRY_CAST(total_amount AS INTEGER) IS NOT NULL)) AS bad_int,
    count(total_amount) FILTER (WHERE NOT (regexp_full_match(total_amount, '[+-]?[0-9]+') AND TRY_CAST(total_amount AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(total_amount) FILTER (WHERE NOT regexp_full_match(total_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(total_amount) FILTER (WHERE NOT (regexp_full_match(total_amount, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(total_amount, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'payment_method' AS column_name, 11 AS ordinal,
    count(payment_method) AS non_null,
    count(payment_method) FILTER (WHERE lower(payment_method) NOT IN ('true', 'false')) AS bad_boolean,
    count(payment_method) FILTER (WHERE NOT (regexp_full_match(payment_method, '[+-]?[0-9]+') AND TRY_CAST(payment_method AS INTEGER) IS NOT NULL)) AS bad_int,
    count(payment_method) FILTER (WHERE NOT (regexp_full_match(payment_method, '[+-]?[0-9]+') AND TRY_CAST(payment_method AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(payment_method) FILTER (WHERE NOT regexp_full_match(payment_method, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(payment_method) FILTER (WHERE NOT (regexp_full_match(payment_method, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(payment_method, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'status' AS column_name, 12 AS ordinal,
    count(status) AS non_null,
    count(status) FILTER (WHERE lower(status) NOT IN ('true', 'false')) AS bad_boolean,
    count(status) FILTER (WHERE NOT (regexp_full_match(status, '[+-]?[0-9]+') AND TRY_CAST(status AS INTEGER) IS NOT NULL)) AS bad_int,
    count(status) FILTER (WHERE NOT (regexp_full_match(status, '[+-]?[0-9]+') AND TRY_CAST(status AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(status) FILTER (WHERE NOT regexp_full_match(status, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(status) FILTER (WHERE NOT (regexp_full_match(status, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(status, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'source_system' AS column_name, 13 AS ordinal,
    count(source_system) AS non_null,
    count(source_system) FILTER (WHERE lower(source_system) NOT IN ('true', 'false')) AS bad_boolean,
    count(source_system) FILTER (WHERE NOT (regexp_full_match(source_system, '[+-]?[0-9]+') AND TRY_CAST(source_system AS INTEGER) IS NOT NULL)) AS bad_int,
    count(source_system) FILTER (WHERE NOT (regexp_full_match(source_system, '[+-]?[0-9]+') AND TRY_CAST(source_system AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(source_system) FILTER (WHERE NOT regexp_full_match(source_system, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(source_system) FILTER (WHERE NOT (regexp_full_match(source_system, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(source_system, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
  UNION ALL
  SELECT 'transaction_feed' AS table_name, 'source_file' AS column_name, 14 AS ordinal,
    count(source_file) AS non_null,
    count(source_file) FILTER (WHERE lower(source_file) NOT IN ('true', 'false')) AS bad_boolean,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS INTEGER) IS NOT NULL)) AS bad_int,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[+-]?[0-9]+') AND TRY_CAST(source_file AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(source_file) FILTER (WHERE NOT regexp_full_match(source_file, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_double,
    count(source_file) FILTER (WHERE NOT (regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(source_file, '%Y-%m-%d') IS NOT NULL)) AS bad_date
  FROM transaction_feed
)
SELECT table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal,
  CASE WHEN non_null = 0 THEN 'string' WHEN bad_boolean = 0 THEN 'boolean' WHEN bad_int = 0 THEN 'int'
       WHEN bad_bigint = 0 THEN 'bigint' WHEN bad_double = 0 THEN 'double' WHEN bad_date = 0 THEN 'date'
       ELSE 'string' END AS inferred_type,
  non_null
FROM column_stats
