SELECT review_score, count(review_comment_message) AS message_count FROM clean_reviews GROUP BY review_score
