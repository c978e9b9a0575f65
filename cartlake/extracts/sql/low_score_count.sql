SELECT count(*) AS review_count, count(*) FILTER (review_score <= 2) AS low_scores FROM clean_reviews
