SELECT trim(order_id, $padding) AS order_id, payment_sequential, trim(payment_type, $padding) AS payment_type,
       payment_installments, payment_value
FROM (SELECT DISTINCT * REPLACE (if(isnan(payment_value), NULL, payment_value) AS payment_value) FROM raw_payments)
