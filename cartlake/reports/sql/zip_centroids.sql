WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
           count(geolocation_city) OVER (PARTITION BY zip_code_prefix, geolocation_city) AS votes
    FROM clean_geolocation
    WHERE zip_code_prefix IS NOT NULL AND geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
)
SELECT zip_code_prefix, count(*) AS point_count, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng,
       first(geolocation_city ORDER BY votes DESC, geolocation_city) AS city
FROM points
GROUP BY zip_code_prefix
