SELECT trim(COLUMNS('_id$'), $padding), review_score, trim(COLUMNS('^review_(comment|creation|answer)'), $padding)
FROM raw_reviews
