WITH $visits,
$app_tags,
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM app_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT appid) FROM app_tags) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.appid = b.appid AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
