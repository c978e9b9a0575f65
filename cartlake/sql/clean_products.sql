SELECT product.* REPLACE (trim(product_id, $padding) AS product_id,
                          trim(product_category_name, $padding) AS product_category_name)
FROM (SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM raw_products GROUP BY ALL) AS product
