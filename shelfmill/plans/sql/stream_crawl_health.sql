WITH $requests
SELECT kind, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start,
    count(*) AS n_requests, count(*) FILTER (status IS NULL OR status >= 400) AS n_failed,
    count(*) FILTER (status = 429) AS n_throttled, count(*) FILTER (status IS NULL) AS n_no_response
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM requests)
GROUP BY kind, window_start
