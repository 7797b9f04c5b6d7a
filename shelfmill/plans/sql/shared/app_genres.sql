app_genres AS (
    SELECT DISTINCT appid, genre FROM apps, unnest(genres) AS shown(genre) WHERE genre <> ''
)
