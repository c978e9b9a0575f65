SELECT purchased::DATE AS purchase_date, count(*) AS order_count
FROM order_details
GROUP BY purchase_date
ORDER BY purchase_date NULLS LAST
