SELECT grouping(purchase_month, customer_state, order_status)::INTEGER AS rolled_up,
       purchase_month, customer_state, order_status, count(*) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue, count(*) FILTER (is_late) AS late_orders
FROM order_details
GROUP BY CUBE (purchase_month, customer_state, order_status)
HAVING order_count > 0
