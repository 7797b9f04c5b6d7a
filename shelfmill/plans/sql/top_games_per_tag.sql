WITH $visits,
$app_tags,
rated AS (
    SELECT appid, name,
        try_cast(regexp_extract(user_review.rating_value, '\A[0-9]{1,9}\z') AS INT) AS rating_value,
        try_cast(regexp_extract(user_review.review_count, '\A[0-9]{1,9}\z') AS INT) AS review_count
    FROM apps
)
SELECT tag,
    (row_number() OVER (PARTITION BY tag ORDER BY rating_value DESC, review_count DESC, appid))::INT AS place,
    appid, name, rating_value, review_count
FROM rated JOIN app_tags USING (appid)
WHERE type = 'game' AND rating_value IS NOT NULL AND review_count IS NOT NULL
QUALIFY place <= 10
