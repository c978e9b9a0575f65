SELECT 'fato_pedidos' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS key_count,
       count(order_id) AS orders_matched
FROM order_fact
UNION ALL
SELECT 'dim_cliente', count(*), count(DISTINCT customer_id),
       (SELECT count(*) FROM order_fact SEMI JOIN customer_dimension USING (customer_id))
FROM customer_dimension
UNION ALL
SELECT 'dim_produto', count(*), count(DISTINCT product_id),
       (SELECT count(*) FROM order_fact SEMI JOIN product_dimension USING (product_id))
FROM product_dimension
UNION ALL
SELECT 'dim_tempo', count(*), count(DISTINCT data),
       (SELECT count(*) FROM order_fact SEMI JOIN date_dimension AS days ON data_pedido = days.data)
FROM date_dimension
