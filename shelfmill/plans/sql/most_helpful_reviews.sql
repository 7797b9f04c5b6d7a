WITH $reviews,
$english
SELECT appid, voted_up, (row_number() OVER by_votes)::INT AS place, review_id, votes_up, review
FROM english
WHERE voted_up IS NOT NULL
WINDOW by_votes AS (
    PARTITION BY appid, voted_up ORDER BY votes_up DESC NULLS LAST, created_at DESC, review_id
)
QUALIFY place <= 3
