SELECT product_id, first(seller_id ORDER BY line_no) FILTER (seller_id IS NOT NULL) AS seller_id
FROM clean_items
GROUP BY product_id
