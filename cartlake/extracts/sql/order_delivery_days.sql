SELECT line_no, order_id, order_purchase_timestamp, order_delivered_customer_date,
       floor((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400)::BIGINT AS delivery_days
FROM clean_orders
