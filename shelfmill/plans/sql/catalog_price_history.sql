WITH $visits,
changes AS (
    SELECT appid, crawled_at, price,
        price IS DISTINCT FROM lag(price) OVER (PARTITION BY appid ORDER BY crawled_at) AS changed
    FROM visits
),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY appid ORDER BY crawled_at) AS run FROM changes)
SELECT appid, min(crawled_at) AS valid_from,
    lead(min(crawled_at)) OVER (PARTITION BY appid ORDER BY run) AS valid_to,
    price, count(*) AS n_visits
FROM numbered
GROUP BY appid, run, price
