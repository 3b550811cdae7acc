SELECT txn_year, txn_quarter, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM net_fact GROUP BY txn_year, txn_quarter ORDER BY txn_year NULLS FIRST, txn_quarter NULLS FIRST
