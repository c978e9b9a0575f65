SELECT payment_type, max(payment_installments) AS payment_installments FROM clean_payments GROUP BY payment_type
