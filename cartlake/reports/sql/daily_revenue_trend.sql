WITH days AS (
    SELECT purchase_date, count(order_id) AS order_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
    FROM (
        SELECT unnest(generate_series(min(purchased)::DATE, max(purchased)::DATE, INTERVAL 1 DAY))::DATE AS purchase_date
        FROM order_details
    ) LEFT JOIN order_details ON purchase_date = purchased::DATE
    GROUP BY purchase_date
)
SELECT *, (sum(revenue) OVER (ORDER BY purchase_date ROWS 6 PRECEDING))::DECIMAL(18, 2) AS revenue_7d,
       (sum(revenue) OVER (PARTITION BY date_trunc('month', purchase_date) ORDER BY purchase_date))::DECIMAL(18, 2)
           AS revenue_month_to_date
FROM days
