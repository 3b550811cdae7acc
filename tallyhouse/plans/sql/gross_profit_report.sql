, costed AS (
  SELECT strftime(f.transaction_date, '%Y-%m') AS year_month, p.category, f.total_amount, f.quantity * p.cost_price AS cost
  FROM net_fact f LEFT JOIN dim_product p ON f.product_key = p.product_key
),
sums AS (
  SELECT year_month, category, sum(total_amount) AS revenue, coalesce(sum(total_amount) FILTER (cost IS NULL), 0) AS uncosted_revenue,
    coalesce(sum(cost), 0) AS cost_of_goods
  FROM costed GROUP BY year_month, category
),
cents AS (
  SELECT *, revenue - uncosted_revenue - cost_of_goods AS gross_profit, CAST((revenue - uncosted_revenue) * 100 AS BIGINT) AS whole FROM sums
)
SELECT year_month, category, revenue, uncosted_revenue, cost_of_goods, gross_profit,
  CASE WHEN whole > 0 THEN sign(gross_profit) * ((CAST(abs(gross_profit) * 100 AS BIGINT) * 20000 + whole) // (2 * whole)) / 100 END AS gross_profit_pct
FROM cents
