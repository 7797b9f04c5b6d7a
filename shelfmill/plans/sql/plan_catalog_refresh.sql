WITH $visits,
$reviews
SELECT appid, 'https://store.example/app/' || appid || '/?cc=US' AS url, crawled_at AS last_visit_at,
    count(*) AS n_new_reviews
FROM reviews LEFT JOIN apps USING (appid)
WHERE crawled_at IS NULL OR created_at > crawled_at
GROUP BY appid, crawled_at
