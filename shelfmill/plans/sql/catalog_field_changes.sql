WITH $visits,
observed AS (
    SELECT appid, crawled_at AS seen_at,
        unnest([
            'name', 'type', 'required_age', 'original_price', 'release_date',
            'dlc_list', 'developers', 'publishers', 'genres', 'user_tags'
        ]) AS field,
        unnest([
            [name], [type], [required_age], [price_overview.original_price], [release_date],
            dlc_list, developers, publishers, genres, user_tags
        ]) AS shown
    FROM visits
),
compared AS (
    SELECT appid, seen_at, lag(seen_at) OVER history AS previous_at, field,
        coalesce(list_distinct(lag(shown) OVER history), []) AS earlier,
        coalesce(list_distinct(shown), []) AS later
    FROM observed
    WINDOW history AS (PARTITION BY appid, field ORDER BY seen_at)
)
SELECT appid, seen_at, previous_at, field, if(list_contains(later, item), 'added', 'removed') AS change,
    item AS value
FROM compared, unnest(list_concat(earlier, later)) AS either(item)
WHERE previous_at IS NOT NULL AND list_contains(earlier, item) <> list_contains(later, item)
