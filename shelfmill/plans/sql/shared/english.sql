review_words AS (
    SELECT review_id, unnest(regexp_extract_all(lower(review), '\p{L}+')) AS word
    FROM reviews
    WHERE length(review) > 10
),
english_scores AS (
    SELECT review_id,
        count(*) FILTER (word IN ('the', 'of', 'and', 'to', 'a', 'in', 'is', 'that', 'it', 'for'))
            AS english_score
    FROM review_words
    GROUP BY review_id
    HAVING english_score > greatest(
        count(*) FILTER (word IN ('der', 'die', 'und', 'in', 'den', 'von', 'zu', 'das', 'mit', 'sich')),
        count(*) FILTER (word IN ('de', 'la', 'que', 'el', 'en', 'y', 'los', 'se', 'del', 'las')),
        count(*) FILTER (word IN ('de', 'la', 'le', 'et', 'les', 'des', 'en', 'un', 'du', 'une'))
    )
),
english AS (
    SELECT * FROM reviews JOIN english_scores USING (review_id)
)
