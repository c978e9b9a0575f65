SELECT * FROM clean_orders WHERE order_delivered_customer_date IS NOT NULL
