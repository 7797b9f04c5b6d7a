WITH $visits,
$reviews,
counts AS (
    SELECT appid, crawled_at IS NOT NULL AS in_catalog, name, count(review_id) AS n_reviews,
        count(*) FILTER (voted_up) AS n_up, count(*) FILTER (NOT voted_up) AS n_down,
        count(DISTINCT author_id) AS n_authors, avg(voted_up::INT) AS up_share,
        nullif(count(voted_up), 0) AS n, 1.96::DOUBLE AS z
    FROM apps FULL JOIN reviews USING (appid)
    GROUP BY appid, in_catalog, name
)
SELECT * EXCLUDE (n, z),
    if(
        up_share = 0,
        0,
        (up_share + z * z / (2 * n) - z * sqrt(up_share * (1 - up_share) / n + z * z / (4 * n * n)))
            / (1 + z * z / n)
    ) AS score
FROM counts
