SELECT order_id, if(order_delivered_customer_date > order_estimated_delivery_date, 1, 0) AS late_orders FROM first_orders
