SELECT 'vw_receita_mensal' AS view_name, strftime(data_pedido, '%Y-%m') AS label, NULL::DOUBLE AS review_score,
       sum(payment_value)::DOUBLE AS measure, count(order_id) AS total_pedidos
FROM order_fact_incremental
GROUP BY label
UNION ALL
SELECT 'vw_top_categorias', coalesce(product_category_name_english, product_category_name), NULL,
       sum(payment_value)::DOUBLE, count(DISTINCT order_id)
FROM order_fact_incremental LEFT JOIN product_dimension USING (product_id)
GROUP BY 2
UNION ALL
SELECT 'vw_entrega_por_estado', customer_state, NULL, round(100 * sum(tempo_entrega_dias) / count(*)) / 100, count(order_id)
FROM order_fact_incremental LEFT JOIN customer_dimension USING (customer_id)
WHERE tempo_entrega_dias IS NOT NULL
GROUP BY 2
UNION ALL
SELECT 'vw_pedidos_atrasados', NULL, NULL, round(10000 * sum(entregue_com_atraso::INTEGER) / count(*)) / 100, count(*)
FROM order_fact_incremental
UNION ALL
SELECT 'vw_reviews', NULL, review_score, NULL, count(order_id)
FROM order_fact_incremental
WHERE review_score IS NOT NULL
GROUP BY 3
