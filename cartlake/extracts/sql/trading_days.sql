SELECT DISTINCT order_purchase_timestamp::DATE AS data FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL
