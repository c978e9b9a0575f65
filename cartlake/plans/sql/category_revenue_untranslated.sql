SELECT product_category_name AS categoria, sum(payment_value)::DOUBLE AS receita, count(order_id) AS total_pedidos
FROM order_fact LEFT JOIN first_products USING (product_id)
GROUP BY categoria
