SELECT product_id, count(*) AS units, coalesce(sum(price::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue
FROM clean_items
WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY revenue DESC, product_id
