SELECT purchase_month, payment_type, payment_count, order_count, total AS amount,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY purchase_month), 0) AS amount_share, mean_installments
FROM (
    SELECT purchase_month, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(payment_value::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS total,
           avg(payment_installments) AS mean_installments
    FROM clean_payments JOIN order_details USING (order_id)
    GROUP BY ALL
)
