WITH lines AS (
    SELECT order_id, product_category_name AS category, coalesce(amount, 0)::DOUBLE AS paid,
           greatest(coalesce(price, 0), 0)::DECIMAL(18, 2)::DOUBLE AS weight
    FROM order_details LEFT JOIN clean_items USING (order_id) LEFT JOIN first_products USING (product_id)
)
SELECT category, sum(paid * share) AS revenue, count(DISTINCT order_id) AS order_count
FROM (
    SELECT *, coalesce(weight / nullif(sum(weight) OVER same_order, 0), 1 / count(*) OVER same_order) AS share
    FROM lines
    WINDOW same_order AS (PARTITION BY order_id)
)
GROUP BY category
