-- One row per non-null order id, with its customer, amount and score.
SELECT order_id, order_status, customer_unique_id, customer_state, customer_zip_code_prefix,
       order_purchase_timestamp AS purchased, order_approved_at AS approved, order_delivered_carrier_date AS handed_over,
       order_delivered_customer_date AS delivered, order_estimated_delivery_date AS estimated,
       strftime(purchased, '%Y-%m') AS purchase_month, coalesce(delivered > estimated, false) AS is_late,
       payment_value AS amount, review_score
FROM first_orders
LEFT JOIN first_customers USING (customer_id)
LEFT JOIN payment_rollup USING (order_id)
LEFT JOIN review_rollup USING (order_id)
WHERE order_id IS NOT NULL
