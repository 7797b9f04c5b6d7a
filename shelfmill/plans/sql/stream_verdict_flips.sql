SELECT review_id, fetched_at AS flipped_at, appid, voted_up, lag(fetched_at) OVER history AS previous_at,
    review IS DISTINCT FROM lag(review) OVER history AS text_changed
FROM (SELECT DISTINCT * FROM user_reviews WHERE voted_up IS NOT NULL)
WINDOW history AS (PARTITION BY review_id ORDER BY fetched_at)
QUALIFY voted_up <> lag(voted_up) OVER history
