WITH $visits,
offers AS (
    SELECT DISTINCT appid, try_cast(regexp_extract(id, '\A[0-9]{1,18}\z') AS BIGINT) AS dlc_id
    FROM apps, unnest(dlc_list) AS listed(id)
)
SELECT game.appid, count(dlc_id) AS n_dlc, count(dlc_id) - count(add_on.appid) AS n_unknown,
    count(add_on.appid) - count(add_on.price) AS n_unpriced,
    coalesce(sum(add_on.price), 0) AS dlc_price, game.price + dlc_price AS total_price
FROM apps AS game
LEFT JOIN offers ON offers.appid = game.appid AND dlc_id <> game.appid
LEFT JOIN apps AS add_on ON add_on.appid = dlc_id
WHERE game.type = 'game'
GROUP BY game.appid, game.price
