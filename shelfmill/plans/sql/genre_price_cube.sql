WITH $visits,
$app_genres,
typed AS (SELECT appid, coalesce(type, '(none)') AS type, price FROM apps),
placed AS (
    SELECT coalesce(genre, '(none)') AS genre, type, price FROM typed LEFT JOIN app_genres USING (appid)
),
cells AS (
    SELECT 'both' AS grain, genre, type, price FROM placed
    UNION ALL SELECT 'genre', genre, '(all)', price FROM placed
    UNION ALL SELECT 'type', '(all)', type, price FROM typed
    UNION ALL SELECT 'total', '(all)', '(all)', price FROM typed
)
SELECT grain, genre, type, count(*) AS n_apps, count(*) FILTER (price = 0) AS n_free,
    count(*) FILTER (price IS NULL) AS n_unpriced,
    avg(price) FILTER (price > 0) AS mean_price, median(price) FILTER (price > 0) AS median_price
FROM cells
GROUP BY grain, genre, type
