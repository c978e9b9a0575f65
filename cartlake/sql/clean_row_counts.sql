SELECT 'orders' AS table_name, count(*) AS row_count FROM clean_orders
UNION ALL SELECT 'order_items', count(*) FROM clean_items
UNION ALL SELECT 'payments', count(*) FROM clean_payments
UNION ALL SELECT 'reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'customers', count(*) FROM clean_customers
UNION ALL SELECT 'products', count(*) FROM clean_products
UNION ALL SELECT 'sellers', count(*) FROM clean_sellers
UNION ALL SELECT 'geolocation', count(*) FROM clean_geolocation
UNION ALL SELECT 'category_translation', count(*) FROM clean_translation
