SELECT DISTINCT ON (order_id) * EXCLUDE (line_no)
FROM (SELECT * FROM first_orders WHERE order_id IS NOT NULL UNION ALL BY NAME SELECT * FROM newest_updates)
ORDER BY exported_at DESC NULLS LAST
