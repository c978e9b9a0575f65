SELECT trim(geolocation_zip_code_prefix, $padding) AS geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       trim(geolocation_city, $padding) AS geolocation_city, trim(geolocation_state, $padding) AS geolocation_state
FROM (
    SELECT DISTINCT * REPLACE (if(isnan(geolocation_lat), NULL, geolocation_lat) AS geolocation_lat,
                               if(isnan(geolocation_lng), NULL, geolocation_lng) AS geolocation_lng)
    FROM raw_geolocation
)
