-- Shared CTEs: the silver and gold tables of a full load at 2022-01-01 00:00:00,
-- stated in DuckDB SQL over the raw feeds, which are registered as views.
typed_txn AS (
  SELECT transaction_id, customer_id, product_id, store_id,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(transaction_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(transaction_date || ' ' || transaction_time, '%Y-%m-%d %H:%M:%S') END
      AS transaction_ts,
    TRY_CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,10))) AS INTEGER) AS quantity,
    TRY_CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
    TRY_CAST(discount_pct AS DECIMAL(7,4)) AS discount_pct,
    TRY_CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
    payment_method, status, source_system, source_file, received_at,
    transaction_date AS raw_transaction_date, transaction_time AS raw_transaction_time,
    quantity AS raw_quantity, unit_price AS raw_unit_price, discount_pct AS raw_discount_pct,
    total_amount AS raw_total_amount
  FROM transaction_feed
),
checked_txn AS (
  SELECT *,
    CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
         WHEN customer_id IS NULL THEN 'missing_customer_id'
         WHEN product_id IS NULL THEN 'missing_product_id'
         WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
         WHEN total_amount IS NULL OR total_amount <= 0 THEN 'bad_total_amount' END AS reason
  FROM typed_txn
),
latest_txn AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC,
      customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST,
      raw_transaction_date ASC NULLS LAST, raw_transaction_time ASC NULLS LAST,
      raw_quantity ASC NULLS LAST, raw_unit_price ASC NULLS LAST, raw_discount_pct ASC NULLS LAST,
      raw_total_amount ASC NULLS LAST, payment_method ASC NULLS LAST, status ASC NULLS LAST,
      source_system ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM checked_txn WHERE reason IS NULL) WHERE rn = 1
),
silver_transactions AS (
  SELECT transaction_id, customer_id, product_id, store_id, transaction_date, transaction_ts,
    CAST(year(transaction_date) AS INTEGER) AS txn_year,
    CAST(month(transaction_date) AS INTEGER) AS txn_month,
    CAST(quarter(transaction_date) AS INTEGER) AS txn_quarter,
    CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS txn_day_of_week,
    dayofweek(transaction_date) IN (0, 6) AS is_weekend,
    quantity, unit_price, discount_pct,
    TRY_CAST(round(CAST(quantity AS DECIMAL(38,0)) * unit_price * discount_pct, 2) AS DECIMAL(12,2))
      AS discount_amount,
    TRY_CAST(round(CAST(quantity AS DECIMAL(38,0)) * unit_price, 2) AS DECIMAL(12,2)) AS gross_revenue,
    total_amount, payment_method, status, status = 'Returned' AS is_returned, source_system,
    TIMESTAMP '2022-01-01 00:00:00' AS _silver_updated_at
  FROM latest_txn
),
latest_customer AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC,
      first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST,
      city ASC NULLS LAST, segment ASC NULLS LAST, signup_date ASC NULLS LAST,
      is_active ASC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1
),
clean_customer AS (
  SELECT customer_id,
    array_to_string(list_transform(string_split(trim(first_name), ' '),
      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name,
    array_to_string(list_transform(string_split(trim(last_name), ' '),
      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
    lower(trim(email)) AS email,
    array_to_string(list_transform(string_split(trim(city), ' '),
      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city,
    trim(segment) AS segment,
    CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
    CASE WHEN lower(trim(is_active)) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(trim(is_active)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_active
  FROM latest_customer
),
silver_customers AS (
  SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, first_name, last_name,
    email, string_split(email, '@')[-1] AS email_domain, city, segment, signup_date, is_active,
    CAST(date_diff('day', signup_date, DATE '2022-01-01') AS INTEGER) AS customer_tenure_days,
    TIMESTAMP '2022-01-01 00:00:00' AS _silver_updated_at
  FROM clean_customer
),
latest_product AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC,
      product_name ASC NULLS LAST, category ASC NULLS LAST, sub_category ASC NULLS LAST,
      unit_price ASC NULLS LAST, cost_price ASC NULLS LAST, supplier ASC NULLS LAST,
      in_stock ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM product_feed WHERE product_id IS NOT NULL) WHERE rn = 1
),
priced_product AS (
  SELECT *, TRY_CAST(unit_price AS DECIMAL(10,2)) AS price, TRY_CAST(cost_price AS DECIMAL(10,2)) AS cost
  FROM latest_product
),
margin_product AS (
  SELECT *, CAST(price * 100 AS BIGINT) AS p_cents, (CAST(price * 100 AS BIGINT) - CAST(cost * 100 AS BIGINT)) * 10000 AS m_num
  FROM priced_product
),
silver_products AS (
  SELECT product_id,
    array_to_string(list_transform(string_split(trim(product_name), ' '),
      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS product_name,
    array_to_string(list_transform(string_split(trim(category), ' '),
      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
    sub_category, price AS unit_price, cost AS cost_price,
    CASE WHEN p_cents IS NULL OR p_cents = 0 OR m_num IS NULL THEN NULL
         ELSE CAST(CAST(sign(m_num) * sign(p_cents) * ((2 * abs(m_num) + abs(p_cents)) // (2 * abs(p_cents)))
                        AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) END AS gross_margin_pct,
    CASE WHEN price < 50 THEN 'Budget' WHEN price < 300 THEN 'Mid-Range' ELSE 'Premium' END AS price_tier,
    supplier,
    CASE WHEN lower(trim(in_stock)) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(trim(in_stock)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS in_stock,
    TIMESTAMP '2022-01-01 00:00:00' AS _silver_updated_at
  FROM margin_product
),
latest_store AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY received_at DESC,
      store_name ASC NULLS LAST, store_type ASC NULLS LAST, city ASC NULLS LAST,
      region ASC NULLS LAST, open_date ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM store_feed WHERE store_id IS NOT NULL) WHERE rn = 1
),
silver_stores AS (
  SELECT store_id,
    array_to_string(list_transform(string_split(trim(store_name), ' '),
      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS store_name,
    trim(store_type) AS store_type,
    array_to_string(list_transform(string_split(trim(city), ' '),
      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city,
    array_to_string(list_transform(string_split(trim(region), ' '),
      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region,
    CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(open_date, '%Y-%m-%d') AS DATE) END AS open_date,
    CAST(date_diff('day', CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(open_date, '%Y-%m-%d') AS DATE) END, DATE '2022-01-01') AS INTEGER)
      AS store_age_days,
    trim(store_type) = 'Online' AS is_online,
    TIMESTAMP '2022-01-01 00:00:00' AS _silver_updated_at
  FROM latest_store
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month_num, strftime(d, '%B') AS month_name,
    strftime(d, '%b') AS month_short, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
    CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    strftime(d, '%A') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
    strftime(d, '%Y-%m') AS year_month, strftime(d, '%Y') || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter
  FROM (SELECT CAST(g.d AS DATE) AS d
        FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS g(d))
),
dim_product AS (
  SELECT substr(sha256(product_id), 1, 16) AS product_key, product_id, product_name, category,
    sub_category, unit_price, cost_price, gross_margin_pct, price_tier, supplier, in_stock,
    TIMESTAMP '2022-01-01 00:00:00' AS dw_created_at
  FROM silver_products
),
dim_store AS (
  SELECT substr(sha256(store_id), 1, 16) AS store_key, store_id, store_name, store_type, city,
    region, open_date, store_age_days, is_online, TIMESTAMP '2022-01-01 00:00:00' AS dw_created_at
  FROM silver_stores
),
dim_customer AS (
  SELECT substr(sha256(customer_id || '|2022-01-01 00:00:00'), 1, 16) AS customer_key,
    customer_id, full_name, first_name, last_name, email, email_domain, city, segment,
    signup_date, is_active, customer_tenure_days, DATE '2022-01-01' AS effective_start_date,
    DATE '9999-12-31' AS effective_end_date, true AS is_current,
    TIMESTAMP '2022-01-01 00:00:00' AS dw_created_at, TIMESTAMP '2022-01-01 00:00:00' AS dw_updated_at
  FROM silver_customers
),
keyed_txn AS (
  SELECT t.*, c.customer_key, p.product_key, s.store_key, d.date_key
  FROM silver_transactions t
  LEFT JOIN (SELECT customer_id, customer_key FROM dim_customer WHERE is_current) c
    ON t.customer_id = c.customer_id
  LEFT JOIN dim_product p ON t.product_id = p.product_id
  LEFT JOIN dim_store s ON t.store_id = s.store_id
  LEFT JOIN dim_date d ON t.transaction_date = d.full_date
),
fact_sales AS (
  SELECT substr(sha256(concat_ws('|', transaction_id, strftime(transaction_date, '%Y-%m-%d'))), 1, 16)
      AS sales_key,
    transaction_id, customer_key, product_key, store_key, date_key, transaction_date, txn_year,
    txn_month, txn_quarter, payment_method, source_system, status, is_returned, quantity,
    unit_price, discount_pct, discount_amount, gross_revenue, total_amount,
    TIMESTAMP '2022-01-01 00:00:00' AS dw_created_at
  FROM keyed_txn
),
net_fact AS (
  SELECT * FROM fact_sales WHERE is_returned = false
)
