WITH $visits,
$reviews
SELECT appid, created_at::DATE AS review_date, name, count(*) AS n_reviews,
    count(*) FILTER (voted_up) AS n_up, count(*) FILTER (NOT voted_up) AS n_down
FROM reviews LEFT JOIN apps USING (appid)
GROUP BY appid, review_date, name
