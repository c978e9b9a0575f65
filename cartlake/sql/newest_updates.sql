SELECT DISTINCT ON (order_id) * FROM clean_updates WHERE order_id IS NOT NULL ORDER BY exported_at DESC, line_no
