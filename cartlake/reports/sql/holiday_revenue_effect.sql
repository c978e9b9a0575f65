WITH baselines AS (
    SELECT holiday_date, coalesce(sum(amount), 0)::DOUBLE / count(DISTINCT earlier) AS baseline_revenue
    FROM (SELECT holiday_date, holiday_date - unnest([7, 14, 21, 28]) AS earlier FROM holiday_days)
    LEFT JOIN order_details ON purchased::DATE = earlier
    WHERE earlier NOT IN (SELECT holiday_date FROM holiday_days)
    GROUP BY holiday_date
)
SELECT holiday_date, holiday_names, count(order_id) AS order_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue,
       baseline_revenue, revenue::DOUBLE / nullif(baseline_revenue, 0) AS revenue_ratio
FROM holiday_days LEFT JOIN baselines USING (holiday_date) LEFT JOIN order_details ON purchased::DATE = holiday_date
GROUP BY holiday_date, holiday_names, baseline_revenue
