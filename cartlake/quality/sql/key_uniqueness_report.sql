WITH keys AS (
    SELECT 'orders' AS table_name, [order_id] AS parts FROM clean_orders
    UNION ALL SELECT 'customers', [customer_id] FROM clean_customers
    UNION ALL SELECT 'products', [product_id] FROM clean_products
    UNION ALL SELECT 'sellers', [seller_id] FROM clean_sellers
    UNION ALL SELECT 'reviews', [review_id] FROM clean_reviews
    UNION ALL SELECT 'category_translation', [product_category_name] FROM clean_translation
    UNION ALL SELECT 'order_items', [order_id, order_item_id::VARCHAR] FROM clean_items
    UNION ALL SELECT 'payments', [order_id, payment_sequential::VARCHAR] FROM clean_payments
), numbered AS (SELECT *, row_number() OVER (PARTITION BY table_name, parts) AS copy_no FROM keys)
SELECT table_name, count(copy_no) AS row_count, count(*) FILTER (copy_no > 1) AS surplus_rows,
       count(*) FILTER (copy_no = 2) AS repeated_keys,
       count(*) FILTER (list_count(parts) < len(parts)) AS null_key_rows, surplus_rows = 0 AS passed
FROM (SELECT table_name FROM export_row_counts WHERE table_name != 'geolocation') LEFT JOIN numbered USING (table_name)
GROUP BY table_name
