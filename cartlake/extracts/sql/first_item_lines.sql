SELECT DISTINCT ON (order_id) * FROM clean_items ORDER BY line_no
