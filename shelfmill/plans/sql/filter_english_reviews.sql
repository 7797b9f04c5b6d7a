WITH $reviews,
$english
SELECT review_id, appid, length(review)::INT AS n_chars, english_score::INT AS english_score FROM english
