SELECT holiday_date, coalesce(string_agg(DISTINCT name, ', ' ORDER BY name), '') AS holiday_names
FROM (
    SELECT try_cast(regexp_extract(trim("date", $padding), $time_form) AS TIMESTAMP)::DATE AS holiday_date,
           trim(name, $padding) AS name
    FROM bronze_holiday_ingest
)
WHERE holiday_date IS NOT NULL
GROUP BY holiday_date
