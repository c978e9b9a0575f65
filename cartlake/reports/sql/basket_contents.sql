SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
FROM (SELECT DISTINCT order_id, product_id FROM clean_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
