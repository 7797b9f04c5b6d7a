app_tags AS (
    SELECT DISTINCT appid, type, tag FROM apps, unnest(user_tags) AS shown(tag) WHERE tag <> ''
)
