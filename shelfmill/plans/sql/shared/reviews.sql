reviews AS (
    SELECT * FROM user_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC) = 1
)
