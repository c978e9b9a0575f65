SELECT product_id, coalesce(product_category_name_english, product_category_name) AS categoria FROM product_dimension
