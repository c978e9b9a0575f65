SELECT order_id, (valor_produtos + valor_frete)::DECIMAL(18, 2) AS amount_due, amount AS amount_paid,
       (coalesce(amount_paid, 0) - coalesce(amount_due, 0))::DECIMAL(18, 2) AS difference,
       CASE WHEN amount_due IS NULL THEN 'no_items' WHEN amount_paid IS NULL THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid' WHEN difference < 0 THEN 'underpaid' END AS finding
FROM order_details LEFT JOIN item_rollup USING (order_id)
WHERE finding IS NOT NULL
