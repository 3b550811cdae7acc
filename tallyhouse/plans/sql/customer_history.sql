SELECT customer_id, full_name, city, segment, effective_start_date, effective_end_date, is_current
FROM history WHERE customer_id = 'C000000010' ORDER BY effective_start_date
