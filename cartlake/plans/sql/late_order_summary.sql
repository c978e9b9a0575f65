SELECT round(10000 * late / nullif(total, 0)) / 100 AS percentual_pedidos_atrasados,
       total AS total_pedidos, late AS pedidos_atrasados
FROM (SELECT count(*) AS total, sum(entregue_com_atraso::INTEGER)::BIGINT AS late FROM order_fact)
