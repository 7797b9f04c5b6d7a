WITH $reviews,
$english,
recency AS (
    SELECT review_id, row_number() OVER (PARTITION BY appid ORDER BY created_at DESC, review_id DESC) AS place
    FROM english
)
SELECT appid, count(*) AS n_all, count(place) AS n_english, count(*) FILTER (place <= 100) AS n_quota,
    avg(voted_up::INT) AS all_share, avg(voted_up::INT) FILTER (place IS NOT NULL) AS english_share,
    avg(voted_up::INT) FILTER (place <= 100) AS quota_share
FROM reviews LEFT JOIN recency USING (review_id)
GROUP BY appid
