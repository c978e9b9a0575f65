SELECT DISTINCT ON (seller_id) * EXCLUDE (line_no), count(*) OVER (PARTITION BY seller_id) - 1 AS rows_dropped
FROM clean_sellers
ORDER BY line_no
