SELECT coalesce(product_category_name_english, product_category_name) AS categoria,
       sum(payment_value)::DOUBLE AS receita, count(DISTINCT order_id) AS total_pedidos
FROM order_fact LEFT JOIN product_dimension USING (product_id)
GROUP BY categoria
ORDER BY receita DESC NULLS LAST, categoria NULLS LAST
