SELECT *, row_number() OVER (PARTITION BY feed_year ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_newest
FROM (SELECT *, try_cast(body AS JSON) AS document FROM holiday_responses WHERE http_status < 400)
WHERE json_type(document) = 'ARRAY' AND len([kind FOR kind IN json_type(document, '$[*]') IF kind != 'OBJECT']) = 0
