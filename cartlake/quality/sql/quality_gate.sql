SELECT check_no, check_name, table_name, column_name, observed::BIGINT AS observed,
       if(check_name IN ('unique_key', 'non_negative'), observed = 0, observed >= 1) AS passed
FROM (VALUES
    (1, 'table_exists', 'orders', NULL, 1),
    (2, 'table_exists', 'customers', NULL, 1),
    (3, 'table_exists', 'order_items', NULL, 1),
    (4, 'table_exists', 'payments', NULL, 1),
    (5, 'table_exists', 'products', NULL, 1),
    (6, 'min_rows', 'orders', NULL, (SELECT count(*) FROM clean_orders)),
    (7, 'min_rows', 'customers', NULL, (SELECT count(*) FROM clean_customers)),
    (8, 'min_rows', 'order_items', NULL, (SELECT count(*) FROM clean_items)),
    (9, 'min_rows', 'payments', NULL, (SELECT count(*) FROM clean_payments)),
    (10, 'min_rows', 'products', NULL, (SELECT count(*) FROM clean_products)),
    (11, 'column_exists', 'orders', 'order_id', 1),
    (12, 'unique_key', 'orders', 'order_id', (SELECT count(*) - count(DISTINCT [order_id]) FROM clean_orders)),
    (13, 'column_exists', 'customers', 'customer_id', 1),
    (14, 'unique_key', 'customers', 'customer_id', (SELECT count(*) - count(DISTINCT [customer_id]) FROM clean_customers)),
    (15, 'column_exists', 'products', 'product_id', 1),
    (16, 'unique_key', 'products', 'product_id', (SELECT count(*) - count(DISTINCT [product_id]) FROM clean_products)),
    (17, 'column_exists', 'payments', 'payment_value', 1),
    (18, 'non_negative', 'payments', 'payment_value', (SELECT count(*) FROM clean_payments WHERE payment_value < 0))
) AS checks (check_no, check_name, table_name, column_name, observed)
