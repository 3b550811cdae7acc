SELECT as_of AS update_date, count(*) AS batch_customers,
  count(*) FILTER (WHERE prev_as_of IS NOT NULL AND differs) AS changed,
  count(*) FILTER (WHERE prev_as_of IS NULL) AS new_customers,
  count(*) FILTER (WHERE prev_as_of IS NOT NULL AND NOT differs) AS unchanged
FROM compared WHERE as_of > DATE '2022-01-01' GROUP BY as_of ORDER BY as_of
