requests AS (
    SELECT 'listing' AS kind, fetched_at, status FROM (SELECT DISTINCT * FROM listing_responses)
    UNION ALL
    SELECT 'page', fetched_at, status FROM (SELECT DISTINCT * FROM page_responses)
    UNION ALL
    SELECT 'reviews', fetched_at, status FROM (SELECT DISTINCT * FROM review_responses)
)
