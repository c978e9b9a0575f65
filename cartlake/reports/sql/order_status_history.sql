WITH observations AS (
    SELECT order_id, NULL AS exported_at, order_status FROM first_orders
    UNION ALL
    SELECT order_id, exported_at, first(order_status ORDER BY line_no) FROM clean_updates GROUP BY ALL
), starts AS (
    SELECT * FROM observations
    WHERE order_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER in_time
)
SELECT order_id, (row_number() OVER in_time)::INTEGER AS version_no, order_status, exported_at AS valid_from,
       lead(exported_at) OVER in_time AS valid_to, version_no = count(*) OVER (PARTITION BY order_id) AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)
