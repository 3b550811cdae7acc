SELECT d.year_month,
  CAST(coalesce(sum(f.total_amount) FILTER (WHERE f.source_system = 'POS'), 0) AS DECIMAL(22,2)) AS pos_revenue,
  CAST(coalesce(sum(f.total_amount) FILTER (WHERE f.source_system = 'WebApp'), 0) AS DECIMAL(22,2)) AS webapp_revenue,
  CAST(coalesce(sum(f.total_amount) FILTER (WHERE f.source_system = 'MobileApp'), 0) AS DECIMAL(22,2)) AS mobileapp_revenue,
  CAST(coalesce(sum(f.total_amount) FILTER (WHERE f.source_system IS NULL OR f.source_system NOT IN ('POS', 'WebApp', 'MobileApp')), 0) AS DECIMAL(22,2)) AS other_revenue,
  CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(22,2)) AS total
FROM net_fact f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year_month
