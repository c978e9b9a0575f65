WITH deliveries AS (
    SELECT order_id, purchased::DATE AS purchase_date, (delivered::DATE - purchased::DATE)::INTEGER AS calendar_days
    FROM order_details
    WHERE purchased IS NOT NULL AND delivered IS NOT NULL
), worked AS (
    SELECT order_id, count(*) AS days
    FROM (SELECT order_id, purchase_date + unnest(generate_series(1, calendar_days))::INTEGER AS passed FROM deliveries)
    WHERE isodow(passed) <= 5 AND passed NOT IN (SELECT holiday_date FROM holiday_days)
    GROUP BY order_id
)
SELECT order_id, calendar_days, CASE WHEN calendar_days >= 0 THEN coalesce(days, 0)::INTEGER END AS business_days
FROM deliveries LEFT JOIN worked USING (order_id)
