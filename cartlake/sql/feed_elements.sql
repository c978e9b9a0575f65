SELECT response_id, is_newest, feed_year, record_no::INTEGER AS record_no,
       element ->> 'date' AS "date", element ->> 'name' AS name, element ->> 'type' AS type,
       api_url AS _api_url, strftime(fetched_at, '%Y%m%d_%H%M%S') AS _ingestion_ts
FROM (
    SELECT *, unnest(json_extract(document, '$[*]')) AS element,
           generate_subscripts(json_extract(document, '$[*]'), 1) AS record_no
    FROM usable_responses
)
