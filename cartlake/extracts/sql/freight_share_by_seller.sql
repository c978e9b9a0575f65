SELECT seller_id,
       (100 * coalesce(sum(freight_value::DECIMAL(18, 2)), 0))::DOUBLE / nullif(sum(price::DECIMAL(18, 2)), 0)
           AS freight_percent
FROM clean_items
GROUP BY seller_id
