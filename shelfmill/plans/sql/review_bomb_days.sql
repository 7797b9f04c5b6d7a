WITH $reviews,
daily AS (
    SELECT appid, created_at::DATE AS review_date,
        count(*) FILTER (NOT voted_up) AS n_down, count(*) FILTER (voted_up) AS n_up
    FROM reviews
    GROUP BY appid, review_date
)
SELECT *, (sum(n_down) OVER four_weeks - n_down)::BIGINT AS n_down_before
FROM daily
WINDOW four_weeks AS (PARTITION BY appid ORDER BY review_date RANGE INTERVAL 28 DAY PRECEDING)
QUALIFY n_down >= 5 AND n_down > n_up AND 28 * n_down > 5 * n_down_before
