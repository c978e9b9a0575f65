SELECT strftime(data_pedido, '%Y-%m') AS ano_mes, sum(payment_value)::DOUBLE AS receita,
       count(DISTINCT order_id) AS total_pedidos,
       round((100 * sum(payment_value))::BIGINT / nullif(total_pedidos, 0)) / 100 AS ticket_medio
FROM order_fact
GROUP BY ano_mes
ORDER BY ano_mes NULLS LAST
