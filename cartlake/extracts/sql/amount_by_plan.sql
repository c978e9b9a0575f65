SELECT payment_installments, sum(payment_value::DECIMAL(18, 2))::DECIMAL(18, 2) AS amount FROM clean_payments GROUP BY ALL
