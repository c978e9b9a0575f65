SELECT customer_unique_id, coalesce(string_agg(DISTINCT customer_state, ', ' ORDER BY customer_state), '') AS customer_states
FROM clean_customers
GROUP BY customer_unique_id
