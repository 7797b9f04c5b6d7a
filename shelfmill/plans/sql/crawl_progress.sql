WITH stages(stage, work_list, finished_list) AS (
    VALUES ('catalog', 'all', 'done'), ('reviews', 'done', 'reviewed')
),
listed AS (
    SELECT stage, bool_or(manifest = work_list) AS wanted, bool_or(manifest = finished_list) AS finished
    FROM stages LEFT JOIN id_manifests ON manifest IN (work_list, finished_list)
    GROUP BY stage, appid
)
SELECT stage, count(*) FILTER (wanted) AS n_total, count(*) FILTER (wanted AND finished) AS n_done,
    count(*) FILTER (wanted AND NOT finished) AS n_pending,
    count(*) FILTER (finished AND NOT wanted) AS n_stray
FROM listed
GROUP BY stage
