SELECT trim(COLUMNS('_id$'), $padding), review_score, trim(COLUMNS('^review_comment'), $padding),
       try_cast(regexp_extract(trim(COLUMNS('_(timestamp|date)$'), $padding), $time_form) AS TIMESTAMP)
FROM (SELECT DISTINCT * FROM raw_reviews)
