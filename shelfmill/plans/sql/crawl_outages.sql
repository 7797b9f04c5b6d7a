WITH $requests,
bad_hours AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_all,
        count(*) FILTER (status IS NULL OR status >= 400) AS n_bad, count(*) FILTER (status = 429) AS n_429
    FROM requests
    GROUP BY hour_start
    HAVING 2 * n_bad > n_all
),
runs AS (SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run FROM bad_hours)
SELECT min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    sum(n_all)::BIGINT AS n_requests, sum(n_bad)::BIGINT AS n_failed, sum(n_429)::BIGINT AS n_throttled
FROM runs
GROUP BY run
