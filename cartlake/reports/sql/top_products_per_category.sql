SELECT product_category_name AS category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER AS rank_no,
       product_id, units, revenue
FROM products_by_revenue LEFT JOIN first_products USING (product_id)
QUALIFY rank_no <= 10
