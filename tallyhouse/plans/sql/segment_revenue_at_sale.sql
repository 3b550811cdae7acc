, bounded AS (
  SELECT customer_id, customer_key, segment, effective_end_date,
    CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY effective_start_date) > 1
         THEN effective_start_date END AS valid_from
  FROM history
)
SELECT b.segment, t.txn_year, CAST(sum(t.total_amount) AS DECIMAL(22,2)) AS revenue,
  count(DISTINCT b.customer_id) AS customers, count(*) AS transactions
FROM silver_transactions t JOIN bounded b ON t.customer_id = b.customer_id
  AND (b.valid_from IS NULL OR b.valid_from <= t.transaction_date) AND t.transaction_date < b.effective_end_date
WHERE t.is_returned = false
GROUP BY b.segment, t.txn_year
