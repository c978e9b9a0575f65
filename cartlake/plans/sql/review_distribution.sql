SELECT review_score, count(*) AS total_pedidos
FROM order_details
WHERE review_score IS NOT NULL
GROUP BY review_score
ORDER BY review_score
