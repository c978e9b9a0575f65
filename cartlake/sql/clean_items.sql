SELECT line_no, trim(order_id, $padding) AS order_id, order_item_id, trim(product_id, $padding) AS product_id,
       trim(seller_id, $padding) AS seller_id, trim(shipping_limit_date, $padding) AS shipping_limit_date,
       price, freight_value
FROM (
    SELECT min(line_no) AS line_no, order_id, order_item_id, product_id, seller_id, shipping_limit_date,
           if(isnan(price), NULL, price) AS price, if(isnan(freight_value), NULL, freight_value) AS freight_value
    FROM raw_order_items
    GROUP BY ALL
)
