SELECT COLUMNS('^product_') FROM raw_products
