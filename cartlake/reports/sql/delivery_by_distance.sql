WITH trips AS (
    SELECT is_late, floor((epoch(delivered) - epoch(purchased)) / 86400) AS days,
           sin(radians(goal.lat - origin.lat) / 2) ** 2
           + cos(radians(origin.lat)) * cos(radians(goal.lat)) * sin(radians(goal.lng - origin.lng) / 2) ** 2 AS haversine
    FROM order_details
    LEFT JOIN item_rollup USING (order_id)
    LEFT JOIN first_sellers USING (seller_id)
    LEFT JOIN zip_centroids AS origin ON origin.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_centroids AS goal ON goal.zip_code_prefix = customer_zip_code_prefix
    WHERE purchased IS NOT NULL AND delivered IS NOT NULL
)
SELECT (floor(2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) / 100) * 100)::INTEGER AS band_km,
       count(*) AS order_count, avg(days) AS mean_delivery_days, count(*) FILTER (is_late) AS late_orders
FROM trips
GROUP BY band_km
