SELECT try_cast(regexp_extract(trim("date", $padding), $time_form) AS TIMESTAMP) AS "date",
       trim(name, $padding) AS name, trim(type, $padding) AS type, _api_url, _ingestion_ts
FROM (SELECT DISTINCT * EXCLUDE (record_no) FROM bronze_holiday_ingest)
WHERE feed_year = (SELECT max(feed_year) FROM usable_responses)
