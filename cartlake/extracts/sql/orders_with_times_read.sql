SELECT line_no, order_id, customer_id, order_status,
       try_cast(regexp_extract(trim(COLUMNS('^order_.*_(timestamp|at|date)$'), $padding), $time_form) AS TIMESTAMP)
FROM raw_orders
