WITH lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, payment_sequential, payment_type, payment_installments, payment_value
    ) AS copy_no
    FROM (SELECT * REPLACE (if(isnan(payment_value), NULL, payment_value) AS payment_value) FROM raw_payments)
)
SELECT CASE WHEN copy_no > 1 THEN 'repeated_row'
            WHEN lines.order_id IS NULL THEN 'missing_order_id'
            WHEN first_orders.order_id IS NULL THEN 'unknown_order'
            ELSE 'in_revenue' END AS outcome,
       count(*) AS payment_count, coalesce(sum(payment_value::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS amount
FROM lines LEFT JOIN first_orders ON trim(lines.order_id, $padding) = first_orders.order_id
GROUP BY ALL
