WITH unreadable AS (
    SELECT line_no
    FROM (SELECT line_no, unnest([*COLUMNS('(timestamp|_at|date)$')]) AS text FROM raw_orders)
    WHERE trim(text, $padding) != ''
      AND try_cast(regexp_extract(trim(text, $padding), $time_form) AS TIMESTAMP) IS NULL
)
SELECT line_no, order_id, concat_ws(', ',
    CASE WHEN coalesce(order_id, '') = '' THEN 'missing_key' END,
    CASE WHEN order_id != '' AND row_number() OVER (PARTITION BY order_id ORDER BY line_no) > 1 THEN 'repeated_key' END,
    CASE WHEN line_no IN (SELECT line_no FROM unreadable) THEN 'bad_time' END,
    CASE WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'delivered_before_purchase' END,
    CASE WHEN (customer_id IN (SELECT customer_id FROM clean_customers)) IS NOT TRUE THEN 'unknown_customer' END
) AS reasons
FROM clean_orders
QUALIFY reasons != ''
