WITH measures (table_name, column_name, numbers) AS (
    SELECT 'order_items', 'price', list(price) FROM clean_items
    UNION ALL SELECT 'order_items', 'freight_value', list(freight_value) FROM clean_items
    UNION ALL SELECT 'payments', 'payment_value', list(payment_value) FROM clean_payments
    UNION ALL SELECT 'payments', 'payment_installments', list(payment_installments) FROM clean_payments
    UNION ALL SELECT 'reviews', 'review_score', list(review_score) FROM clean_reviews
    UNION ALL SELECT 'products', 'product_weight_g', list(product_weight_g) FROM clean_products
    UNION ALL SELECT 'products', 'product_length_cm', list(product_length_cm) FROM clean_products
    UNION ALL SELECT 'products', 'product_height_cm', list(product_height_cm) FROM clean_products
    UNION ALL SELECT 'products', 'product_width_cm', list(product_width_cm) FROM clean_products
)
SELECT table_name, column_name, len(numbers) AS row_count, len([n FOR n IN numbers IF n IS NULL]) AS null_count,
       len([n FOR n IN numbers IF n = 0]) AS zero_count, len([n FOR n IN numbers IF n < 0]) AS negative_count,
       list_min(numbers) AS min_value, list_max(numbers) AS max_value, list_avg(numbers) AS mean_value,
       negative_count = 0 AS passed
FROM (SELECT * REPLACE (coalesce(numbers, []) AS numbers) FROM measures)
