SELECT seller_id, coalesce(sum(freight_value::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS freight FROM clean_items GROUP BY ALL
