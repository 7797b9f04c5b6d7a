WITH $reviews,
monthly AS (
    SELECT appid, date_trunc('month', created_at)::DATE AS month_start,
        count(*) AS n_reviews, count(*) FILTER (voted_up) AS n_up
    FROM reviews
    WHERE voted_up IS NOT NULL
    GROUP BY appid, month_start
)
SELECT *, sum(n_up) OVER recent / sum(n_reviews) OVER recent AS recent_share,
    sum(n_up) OVER so_far / sum(n_reviews) OVER so_far AS overall_share
FROM monthly
WINDOW so_far AS (PARTITION BY appid ORDER BY month_start),
    recent AS (PARTITION BY appid ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)
