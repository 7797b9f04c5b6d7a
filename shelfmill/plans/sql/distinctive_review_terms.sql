WITH $reviews,
$english,
uses AS (
    SELECT appid, word AS term, count(*) AS n_uses, count(*) OVER (PARTITION BY word) AS n_apps
    FROM english JOIN review_words USING (review_id)
    GROUP BY appid, word
),
scored AS (SELECT *, n_uses * ln((SELECT count(DISTINCT appid) FROM uses) / n_apps) AS score FROM uses)
SELECT appid, (row_number() OVER (PARTITION BY appid ORDER BY round(score, 6) DESC, term))::INT AS place,
    term, n_uses, n_apps, score
FROM scored
QUALIFY place <= 5
