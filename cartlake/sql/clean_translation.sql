SELECT trim(COLUMNS('^product_'), $padding) FROM (SELECT DISTINCT * FROM raw_category_translation)
