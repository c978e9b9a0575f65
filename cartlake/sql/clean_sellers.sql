SELECT line_no, trim(COLUMNS('^seller_'), $padding)
FROM (SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM raw_sellers GROUP BY ALL)
