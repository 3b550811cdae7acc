SELECT transaction_id, gross_revenue, discount_amount, total_amount,
  CAST(total_amount - (gross_revenue - discount_amount) AS DECIMAL(14,2)) AS difference
FROM silver_transactions WHERE abs(gross_revenue - discount_amount - total_amount) > 0.01
