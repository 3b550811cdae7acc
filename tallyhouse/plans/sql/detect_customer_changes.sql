, first_batch AS (
  SELECT * FROM clean_update WHERE as_of = (SELECT min(as_of) FROM clean_update)
)
SELECT b.customer_id, d.city AS old_city, b.city AS new_city, d.segment AS old_segment,
  b.segment AS new_segment, d.is_active AS old_is_active, b.is_active AS new_is_active
FROM first_batch b JOIN dim_customer d ON b.customer_id = d.customer_id AND d.is_current
WHERE d.city IS DISTINCT FROM b.city OR d.segment IS DISTINCT FROM b.segment
   OR d.is_active IS DISTINCT FROM b.is_active
