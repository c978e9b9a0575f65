WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM basket_contents JOIN first_products USING (product_id)
    WHERE category IS NOT NULL
), total AS (SELECT count(DISTINCT order_id) AS baskets FROM members),
occurrences (order_id, chosen) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(chosen, category)
    FROM occurrences JOIN members USING (order_id) JOIN total ON true
    WHERE len(chosen) = 0 OR category > chosen[-1]
    QUALIFY count(*) OVER (PARTITION BY chosen, category) >= greatest(5, baskets / 500)
)
SELECT array_to_string(chosen, ', ') AS categories, len(chosen)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / baskets AS support
FROM occurrences JOIN total ON len(chosen) > 0
GROUP BY chosen, baskets
