SELECT product_id, revenue, row_number() OVER ranking AS rank_no,
       (sum(revenue) OVER ranking)::DECIMAL(18, 2) AS cumulative_revenue,
       (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM products_by_revenue
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
