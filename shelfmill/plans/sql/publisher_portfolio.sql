WITH $visits,
published AS (
    SELECT *, unnest(list_distinct(publishers)) AS publisher,
        coalesce(try_cast(regexp_extract(user_review.review_count, '\A[0-9]{1,9}\z') AS INT), 0) AS n_reviews
    FROM apps
)
SELECT publisher, count(*) AS n_apps, count(*) FILTER (type = 'game') AS n_games,
    count(*) FILTER (list_contains(developers, publisher)) AS n_self_made,
    len([studio FOR studio IN list_distinct(flatten(list(developers))) IF studio <> '']) AS n_developers,
    avg(price) AS mean_price, sum(n_reviews)::BIGINT AS total_reviews,
    first(appid ORDER BY n_reviews DESC, appid) AS top_appid
FROM published
WHERE publisher <> ''
GROUP BY publisher
