SELECT order_id, sum(review_score) / count(review_score) AS review_score
FROM clean_reviews
WHERE order_id IS NOT NULL
GROUP BY order_id
