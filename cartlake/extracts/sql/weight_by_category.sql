SELECT product_category_name, avg(product_weight_g) AS mean_weight_g
FROM first_products
WHERE product_id IS NOT NULL
GROUP BY product_category_name
