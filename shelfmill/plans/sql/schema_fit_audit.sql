WITH $visits,
fields(field, pattern) AS (
    VALUES ('original_price', 'Free|,*([0-9],*)+(\.,*([0-9],*)+)?'), ('dlc_list', '[0-9]{1,18}'),
        ('review_count', '[0-9]{1,9}'), ('rating_value', '[0-9]{1,9}'),
        ('best_rating', '[0-9]{1,9}'), ('worst_rating', '[0-9]{1,9}')
),
raw_values AS (
    SELECT 'original_price' AS field, price_overview.original_price AS raw FROM visits
    UNION ALL SELECT 'review_count', user_review.review_count FROM visits
    UNION ALL SELECT 'rating_value', user_review.rating_value FROM visits
    UNION ALL SELECT 'best_rating', user_review.best_rating FROM visits
    UNION ALL SELECT 'worst_rating', user_review.worst_rating FROM visits
    UNION ALL SELECT 'dlc_list', unnest(dlc_list) FROM visits
),
judged AS (
    SELECT fields.field, raw, regexp_full_match(raw, pattern) AS fits, count(raw_values.field) AS n
    FROM fields LEFT JOIN raw_values ON fields.field = raw_values.field
    GROUP BY ALL
)
SELECT field, sum(if(raw IS NULL, n, 0))::BIGINT AS n_null, sum(if(fits, n, 0))::BIGINT AS n_fit,
    sum(if(NOT fits, n, 0))::BIGINT AS n_lost, first(raw ORDER BY n DESC, raw) FILTER (NOT fits) AS top_lost
FROM judged
GROUP BY field
