SELECT line_no, order_id, order_purchase_timestamp::DATE AS purchase_date FROM clean_orders
