WITH $visits,
$reviews
SELECT review_id, reviews.appid, crawled_at AS price_seen_at, price
FROM reviews ASOF LEFT JOIN visits ON reviews.appid = visits.appid AND created_at >= crawled_at
