-- The fact row of each exported order and of each order's newest update.
SELECT exported_at, order_id, customer_id, product_id, seller_id, order_purchase_timestamp::DATE AS data_pedido,
       order_status, qtd_itens, valor_produtos, valor_frete, payment_value, payment_installments, payment_types,
       review_score,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS entregue_com_atraso,
       floor((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400)::BIGINT AS tempo_entrega_dias
FROM (SELECT * FROM first_orders UNION ALL BY NAME SELECT * FROM newest_updates)
LEFT JOIN item_rollup USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
LEFT JOIN review_rollup USING (order_id)
