WITH $visits,
$app_genres,
$reviews
SELECT coalesce(genre, '(none)') AS genre,
    CASE
        WHEN playtime_minutes IS NULL OR playtime_minutes < 0 THEN 'unknown'
        WHEN playtime_minutes < 120 THEN 'under_2h'
        WHEN playtime_minutes < 600 THEN 'under_10h'
        WHEN playtime_minutes < 3000 THEN 'under_50h'
        ELSE 'from_50h'
    END AS band,
    count(*) AS n_reviews, count(DISTINCT appid) AS n_apps, avg(voted_up::INT) AS up_share
FROM reviews LEFT JOIN app_genres USING (appid)
WHERE voted_up IS NOT NULL
GROUP BY 1, 2
