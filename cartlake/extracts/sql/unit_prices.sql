SELECT product_id, round((100 * revenue)::BIGINT / units) / 100 AS unit_price FROM products_by_revenue
