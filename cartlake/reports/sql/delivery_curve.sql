WITH waits AS (
    SELECT customer_state, delivered,
           (coalesce(delivered::DATE, max(purchased::DATE) OVER ()) - purchased::DATE)::INTEGER AS days_waited
    FROM order_details
    WHERE coalesce(delivered::DATE, purchased::DATE) >= purchased::DATE
      AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), steps AS (
    SELECT customer_state, days_waited,
           (sum(count(*)) OVER (PARTITION BY customer_state ORDER BY days_waited DESC))::BIGINT AS waiting_orders,
           count(delivered) AS delivered_orders
    FROM waits
    GROUP BY customer_state, days_waited
)
SELECT *, 1 - product(1 - delivered_orders / waiting_orders) OVER so_far AS delivered_share
FROM steps
WHERE delivered_orders > 0
WINDOW so_far AS (PARTITION BY customer_state ORDER BY days_waited)
