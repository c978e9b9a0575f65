SELECT customer_state AS estado, round(100 * sum(tempo_entrega_dias) / count(*)) / 100 AS tempo_medio_entrega_dias,
       count(DISTINCT order_id) AS total_pedidos
FROM order_fact LEFT JOIN customer_dimension USING (customer_id)
WHERE tempo_entrega_dias IS NOT NULL
GROUP BY estado
ORDER BY tempo_medio_entrega_dias DESC, estado NULLS LAST
