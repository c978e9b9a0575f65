WITH purchases AS (
    SELECT customer_unique_id, min(purchase_month) OVER buyer AS cohort_month,
           date_diff('month', date_trunc('month', min(purchased) OVER buyer), date_trunc('month', purchased))::INTEGER
               AS months_since
    FROM order_details
    WHERE customer_unique_id IS NOT NULL AND purchased IS NOT NULL
    WINDOW buyer AS (PARTITION BY customer_unique_id)
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_month, months_since, count(DISTINCT customer_unique_id) AS active_buyers, cohort_size,
       active_buyers / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
