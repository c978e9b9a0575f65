SELECT DISTINCT ON (seller_id) * EXCLUDE (line_no) FROM clean_sellers ORDER BY line_no
