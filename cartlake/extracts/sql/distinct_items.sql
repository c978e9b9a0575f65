SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM raw_order_items GROUP BY ALL
