WITH $reviews,
first_fetches AS (SELECT review_id, min(fetched_at) AS first_fetched_at FROM user_reviews GROUP BY review_id)
SELECT review_id, appid, author_id, review, voted_up, votes_up, created_at, first_fetched_at,
    fetched_at AS last_fetched_at
FROM reviews JOIN first_fetches USING (review_id)
