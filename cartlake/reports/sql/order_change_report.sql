WITH compared AS (
    SELECT order_id, was.line_no IS NULL AS is_added, was.order_status AS old_status, now.order_status AS new_status,
           concat_ws(', ',
               if(was.customer_id IS DISTINCT FROM now.customer_id, 'customer_id', NULL),
               if(was.order_status IS DISTINCT FROM now.order_status, 'order_status', NULL),
               if(was.order_purchase_timestamp IS DISTINCT FROM now.order_purchase_timestamp,
                  'order_purchase_timestamp', NULL),
               if(was.order_approved_at IS DISTINCT FROM now.order_approved_at, 'order_approved_at', NULL),
               if(was.order_delivered_carrier_date IS DISTINCT FROM now.order_delivered_carrier_date,
                  'order_delivered_carrier_date', NULL),
               if(was.order_delivered_customer_date IS DISTINCT FROM now.order_delivered_customer_date,
                  'order_delivered_customer_date', NULL),
               if(was.order_estimated_delivery_date IS DISTINCT FROM now.order_estimated_delivery_date,
                  'order_estimated_delivery_date', NULL)
           ) AS differing
    FROM newest_updates AS now LEFT JOIN first_orders AS was USING (order_id)
)
SELECT order_id, CASE WHEN is_added THEN 'added' WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS change_type,
       if(is_added, NULL, differing) AS changed_columns, old_status, new_status
FROM compared
