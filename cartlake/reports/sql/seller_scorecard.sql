SELECT seller_id, seller_state, sum(lines)::BIGINT AS units, coalesce(sum(prices), 0)::DECIMAL(18, 2) AS revenue,
       count(*) AS order_count, count(delivered) AS delivered_orders, count(*) FILTER (is_late) AS late_orders,
       avg(review_score) AS mean_review
FROM (SELECT seller_id, order_id, count(*) AS lines, sum(price::DECIMAL(18, 2)) AS prices FROM clean_items GROUP BY ALL)
JOIN order_details USING (order_id)
LEFT JOIN first_sellers USING (seller_id)
WHERE seller_id IS NOT NULL
GROUP BY ALL
