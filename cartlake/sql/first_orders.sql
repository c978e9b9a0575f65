SELECT DISTINCT ON (order_id) * FROM clean_orders ORDER BY line_no
