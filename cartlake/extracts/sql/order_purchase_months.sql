SELECT line_no, order_id, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month FROM clean_orders
