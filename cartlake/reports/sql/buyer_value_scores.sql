SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT customer_unique_id, (max(max(purchased::DATE)) OVER () - max(purchased::DATE))::INTEGER AS recency_days,
           count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS spend
    FROM order_details
    WHERE customer_unique_id IS NOT NULL AND purchased IS NOT NULL
    GROUP BY customer_unique_id
)
