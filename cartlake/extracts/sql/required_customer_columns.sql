SELECT COLUMNS('^customer_') FROM raw_customers
