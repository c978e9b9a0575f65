SELECT line_no, order_id, order_delivered_customer_date, order_estimated_delivery_date,
       (order_delivered_customer_date > order_estimated_delivery_date) IS TRUE AS is_late
FROM clean_orders
