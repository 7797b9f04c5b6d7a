WITH RECURSIVE $visits,
$app_tags,
tag_sets(appid, tags) AS (
    SELECT appid, [tag] FROM app_tags WHERE type = 'game'
    UNION ALL
    SELECT appid, list_append(tags, tag)
    FROM tag_sets JOIN app_tags USING (appid)
    WHERE len(tags) < 4 AND tag > tags[-1]
)
SELECT tags[1] AS tag_1, tags[2] AS tag_2, coalesce(tags[3], '') AS tag_3, coalesce(tags[4], '') AS tag_4,
    len(tags)::INT AS n_tags, count(*) AS n_games,
    count(*) / (SELECT count(DISTINCT appid) FROM tag_sets) AS support
FROM tag_sets
WHERE len(tags) > 1
GROUP BY tags
HAVING count(*) >= 3 AND 100 * count(*) >= (SELECT count(DISTINCT appid) FROM tag_sets)
