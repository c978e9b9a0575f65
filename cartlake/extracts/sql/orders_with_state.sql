SELECT customer_id, order_id, tempo_entrega_dias, customer_state
FROM order_fact LEFT JOIN customer_dimension USING (customer_id)
