, valid AS (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM checked_txn WHERE reason IS NULL),
months AS (SELECT DISTINCT month, month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closing FROM valid WHERE month IS NOT NULL),
close_state AS (
  SELECT m.month AS state_month, v.* FROM months m JOIN valid v ON v.received_at < m.closing::TIMESTAMPTZ
  QUALIFY row_number() OVER (PARTITION BY m.month, v.transaction_id ORDER BY received_at DESC,
    customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST, raw_transaction_date ASC NULLS LAST,
    raw_transaction_time ASC NULLS LAST, raw_quantity ASC NULLS LAST, raw_unit_price ASC NULLS LAST, raw_discount_pct ASC NULLS LAST,
    raw_total_amount ASC NULLS LAST, payment_method ASC NULLS LAST, status ASC NULLS LAST, source_system ASC NULLS LAST, source_file ASC NULLS LAST) = 1
),
at_close AS (SELECT * FROM close_state WHERE month = state_month AND status <> 'Returned'),
now AS (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM silver_transactions WHERE is_returned = false AND transaction_date IS NOT NULL),
closed AS (
  SELECT month, sum(total_amount) AS revenue, count(*) AS n,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM now w WHERE w.transaction_id = c.transaction_id AND w.month = c.month)) AS withdrawn
  FROM at_close c GROUP BY month
),
known AS (
  SELECT month, sum(total_amount) AS revenue, count(*) AS n,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM close_state c WHERE c.transaction_id = w.transaction_id AND c.state_month = w.month)) AS late
  FROM now w GROUP BY month
)
SELECT strftime(month, '%Y-%m') AS year_month, CAST(coalesce(c.revenue, 0) AS DECIMAL(22,2)) AS revenue_at_close, CAST(coalesce(k.revenue, 0) AS DECIMAL(22,2)) AS revenue_now,
  CAST(coalesce(k.revenue, 0) - coalesce(c.revenue, 0) AS DECIMAL(22,2)) AS revenue_change, coalesce(c.n, 0) AS lines_at_close, coalesce(k.n, 0) AS lines_now,
  coalesce(late, 0) AS late_lines, coalesce(withdrawn, 0) AS withdrawn_lines
FROM closed c FULL JOIN known k USING (month)
