SELECT product_id, count(DISTINCT order_id) AS order_count FROM clean_items GROUP BY product_id
