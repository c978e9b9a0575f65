SELECT product.*, product_category_name_english
FROM first_products AS product
LEFT JOIN clean_translation AS english ON product.product_category_name IS NOT DISTINCT FROM english.product_category_name
