SELECT product_id, order_id, payment_value, product_category_name, product_category_name_english
FROM order_fact LEFT JOIN product_dimension USING (product_id)
