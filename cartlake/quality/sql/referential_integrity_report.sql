WITH links (table_name, column_name, pointers, orphans) AS (
    SELECT 'orders', 'customer_id', list(customer_id),
           (SELECT list(customer_id) FROM clean_orders ANTI JOIN clean_customers USING (customer_id))
    FROM clean_orders
    UNION ALL
    SELECT 'order_items', 'order_id', list(order_id),
           (SELECT list(order_id) FROM clean_items ANTI JOIN clean_orders USING (order_id))
    FROM clean_items
    UNION ALL
    SELECT 'payments', 'order_id', list(order_id),
           (SELECT list(order_id) FROM clean_payments ANTI JOIN clean_orders USING (order_id))
    FROM clean_payments
    UNION ALL
    SELECT 'reviews', 'order_id', list(order_id),
           (SELECT list(order_id) FROM clean_reviews ANTI JOIN clean_orders USING (order_id))
    FROM clean_reviews
    UNION ALL
    SELECT 'order_items', 'product_id', list(product_id),
           (SELECT list(product_id) FROM clean_items ANTI JOIN clean_products USING (product_id))
    FROM clean_items
    UNION ALL
    SELECT 'order_items', 'seller_id', list(seller_id),
           (SELECT list(seller_id) FROM clean_items ANTI JOIN clean_sellers USING (seller_id))
    FROM clean_items
    UNION ALL
    SELECT 'products', 'product_category_name', list(product_category_name),
           (SELECT list(product_category_name) FROM clean_products ANTI JOIN clean_translation USING (product_category_name))
    FROM clean_products
    UNION ALL
    SELECT 'customers', 'customer_zip_code_prefix', list(customer_zip_code_prefix),
           (SELECT list(customer_zip_code_prefix)
            FROM clean_customers ANTI JOIN clean_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix)
    FROM clean_customers
)
SELECT table_name, column_name, coalesce(len(pointers), 0) AS child_rows,
       coalesce(len(pointers) - list_count(pointers), 0) AS null_rows,
       coalesce(list_count(orphans), 0) AS orphan_rows, coalesce(list_unique(orphans), 0)::BIGINT AS orphan_keys
FROM links
