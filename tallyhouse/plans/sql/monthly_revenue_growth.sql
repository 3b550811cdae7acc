, monthly AS (
  SELECT d.year_month, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
    CAST(substr(d.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(d.year_month, 6, 2) AS INTEGER) AS m
  FROM net_fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year_month
)
SELECT a.year_month, a.revenue, p.revenue AS prev_month_revenue,
  CASE WHEN CAST(p.revenue AS DOUBLE) <> 0 THEN (CAST(a.revenue AS DOUBLE) - CAST(p.revenue AS DOUBLE)) * 100 / CAST(p.revenue AS DOUBLE) END AS mom_growth_pct,
  y.revenue AS prev_year_revenue,
  CASE WHEN CAST(y.revenue AS DOUBLE) <> 0 THEN (CAST(a.revenue AS DOUBLE) - CAST(y.revenue AS DOUBLE)) * 100 / CAST(y.revenue AS DOUBLE) END AS yoy_growth_pct
FROM monthly a LEFT JOIN monthly p ON p.m = a.m - 1 LEFT JOIN monthly y ON y.m = a.m - 12
ORDER BY a.year_month
