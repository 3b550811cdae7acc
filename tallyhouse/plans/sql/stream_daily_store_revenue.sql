, first_arrival AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at ASC NULLS LAST,
      customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST,
      raw_transaction_date ASC NULLS LAST, raw_transaction_time ASC NULLS LAST,
      raw_quantity ASC NULLS LAST, raw_unit_price ASC NULLS LAST, raw_discount_pct ASC NULLS LAST,
      raw_total_amount ASC NULLS LAST, payment_method ASC NULLS LAST, status ASC NULLS LAST,
      source_system ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM checked_txn WHERE reason IS NULL AND transaction_date IS NOT NULL) WHERE rn = 1
),
flagged AS (
  SELECT *, received_at < CAST(transaction_date + 3 AS TIMESTAMP) AS on_time FROM first_arrival
)
SELECT transaction_date, store_id,
  CAST(sum(total_amount) FILTER (WHERE on_time AND status IS DISTINCT FROM 'Returned') AS DECIMAL(22,2)) AS revenue,
  count(*) FILTER (WHERE on_time AND status IS DISTINCT FROM 'Returned') AS lines,
  count(*) FILTER (WHERE NOT on_time) AS late_lines
FROM flagged GROUP BY transaction_date, store_id
