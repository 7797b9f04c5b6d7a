visits AS (
    SELECT DISTINCT ON (appid, crawled_at) *,
        CASE
            WHEN price_overview.original_price = 'Free' THEN 0
            WHEN regexp_full_match(replace(price_overview.original_price, ',', ''), '[0-9]+(\.[0-9]+)?')
                THEN replace(price_overview.original_price, ',', '')::DOUBLE
        END AS price
    FROM app_contents
),
apps AS (
    SELECT * FROM visits QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY appid)
)
