-- Shared CTEs: the full customer history, initial extract at 2022-01-01 then every update
-- batch in date order.  A batch row opens a version when its customer is new or its tracked
-- columns differ (NULL-safe) from the customer's previous appearance: that appearance either
-- opened the open version or matched it in every tracked column.
, latest_update AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY update_date, customer_id ORDER BY received_at DESC,
      first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST,
      city ASC NULLS LAST, segment ASC NULLS LAST, signup_date ASC NULLS LAST,
      is_active ASC NULLS LAST) AS rn
    FROM customer_update_feed WHERE customer_id IS NOT NULL) WHERE rn = 1
),
clean_update AS (
  SELECT CAST(update_date AS DATE) AS as_of, customer_id,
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
  FROM latest_update
),
appearances AS (
  SELECT DATE '2022-01-01' AS as_of, customer_id, full_name, first_name, last_name, email,
    email_domain, city, segment, signup_date, is_active, customer_tenure_days
  FROM silver_customers
  UNION ALL
  SELECT as_of, customer_id, concat_ws(' ', first_name, last_name), first_name, last_name, email,
    string_split(email, '@')[-1], city, segment, signup_date, is_active,
    CAST(date_diff('day', signup_date, as_of) AS INTEGER)
  FROM clean_update
),
compared AS (
  SELECT *,
    lag(as_of) OVER w AS prev_as_of,
    (lag(city) OVER w IS DISTINCT FROM city) OR (lag(segment) OVER w IS DISTINCT FROM segment)
      OR (lag(is_active) OVER w IS DISTINCT FROM is_active) AS differs
  FROM appearances
  WINDOW w AS (PARTITION BY customer_id ORDER BY as_of)
),
opened AS (
  SELECT * FROM compared WHERE prev_as_of IS NULL OR differs
),
history AS (
  SELECT substr(sha256(customer_id || '|' || strftime(as_of, '%Y-%m-%d') || ' 00:00:00'), 1, 16) AS customer_key,
    customer_id, full_name, first_name, last_name, email, email_domain, city, segment, signup_date,
    is_active, customer_tenure_days, as_of AS effective_start_date,
    coalesce(lead(as_of) OVER v, DATE '9999-12-31') AS effective_end_date,
    lead(as_of) OVER v IS NULL AS is_current,
    CAST(as_of AS TIMESTAMP) AS dw_created_at,
    CAST(coalesce(lead(as_of) OVER v, as_of) AS TIMESTAMP) AS dw_updated_at
  FROM opened
  WINDOW v AS (PARTITION BY customer_id ORDER BY as_of)
),
current_history AS (
  SELECT * FROM history WHERE is_current
)
