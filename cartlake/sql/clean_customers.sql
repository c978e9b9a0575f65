SELECT line_no, trim(COLUMNS('^customer_'), $padding)
FROM (SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM raw_customers GROUP BY ALL)
