SELECT ceil((epoch(delivered) - epoch(estimated)) / 86400)::BIGINT AS days_late, count(*) AS order_count,
       count(review_score) AS scored_orders, count(*) FILTER (review_score <= 2) AS low_score_orders,
       avg(review_score) AS mean_score
FROM order_details
WHERE days_late IS NOT NULL
GROUP BY days_late
