SELECT order_id, coalesce(sum(payment_value::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS payment_value,
       max(payment_installments) AS payment_installments,
       coalesce(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '') AS payment_types
FROM clean_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
