SELECT *
FROM (SELECT order_id, line_no FROM first_orders WHERE order_id IS NOT NULL)
LEFT JOIN item_rollup USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
LEFT JOIN review_rollup USING (order_id)
