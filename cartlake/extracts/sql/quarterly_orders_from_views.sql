SELECT year(data_pedido) AS ano, quarter(data_pedido) AS trimestre, customer_state, count(*) AS order_count
FROM order_fact LEFT JOIN customer_dimension USING (customer_id)
GROUP BY ALL
