WITH expected AS (
    SELECT order_id, purchased::DATE AS opens, coalesce(delivered::DATE, 'infinity') AS closes, estimated::DATE AS due
    FROM order_details
    WHERE purchased IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT report_date, count(order_id) AS open_orders, count(*) FILTER (due <= report_date) AS overdue_orders
FROM (SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS report_date FROM expected)
LEFT JOIN expected ON opens <= report_date AND closes > report_date
GROUP BY report_date
