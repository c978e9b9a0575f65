SELECT order_id,
       first(product_id ORDER BY line_no) FILTER (product_id IS NOT NULL) AS product_id,
       first(seller_id ORDER BY line_no) FILTER (seller_id IS NOT NULL) AS seller_id,
       count(order_item_id) AS qtd_itens,
       coalesce(sum(price::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS valor_produtos,
       coalesce(sum(freight_value::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS valor_frete
FROM clean_items
WHERE order_id IS NOT NULL
GROUP BY order_id
