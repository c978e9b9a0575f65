SELECT line_no, trim(COLUMNS('_id$|_status$'), $padding),
       try_cast(regexp_extract(trim(COLUMNS('^order_.*_(timestamp|at|date)$'), $padding), $time_form) AS TIMESTAMP)
FROM (SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM raw_orders GROUP BY ALL)
