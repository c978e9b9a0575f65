SELECT DISTINCT ON (product_id) * EXCLUDE (line_no) FROM clean_products ORDER BY line_no
