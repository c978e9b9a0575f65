SELECT * FROM products_by_revenue ORDER BY revenue DESC, product_id LIMIT 10
