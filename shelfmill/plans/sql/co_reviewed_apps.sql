WITH $reviews,
fans AS (
    SELECT appid, author_id, count(*) OVER (PARTITION BY appid) AS n_fans
    FROM (SELECT DISTINCT appid, author_id FROM reviews WHERE voted_up AND author_id IS NOT NULL)
)
SELECT a.appid, (row_number() OVER (PARTITION BY a.appid ORDER BY count(*) DESC, b.appid))::INT AS place,
    b.appid AS other_appid, count(*) AS n_shared, count(*) / sqrt(a.n_fans * b.n_fans) AS cosine
FROM fans AS a JOIN fans AS b ON a.author_id = b.author_id AND a.appid <> b.appid
GROUP BY a.appid, b.appid, a.n_fans, b.n_fans
HAVING count(*) >= 2
QUALIFY place <= 10
