SELECT DISTINCT ON (customer_id) * EXCLUDE (line_no) FROM clean_customers ORDER BY line_no
