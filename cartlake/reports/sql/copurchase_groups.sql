WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM copurchase_pairs
    WHERE 20 * orders_both >= orders_a + orders_b - orders_both
), reached (origin, product_id) AS (
    SELECT DISTINCT product_id, product_id FROM basket_contents
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (product_id) WHERE origin < neighbour
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
