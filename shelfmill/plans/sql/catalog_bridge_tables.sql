WITH $visits,
lists AS (
    SELECT appid, 'developer' AS role, developers AS names FROM apps
    UNION ALL SELECT appid, 'publisher', publishers FROM apps
    UNION ALL SELECT appid, 'genre', genres FROM apps
    UNION ALL SELECT appid, 'tag', user_tags FROM apps
),
mentions AS (
    SELECT DISTINCT appid, role, name, (list_position(names, name) - 1)::INT AS pos
    FROM lists, unnest(names) AS listed(name)
    WHERE name <> ''
)
SELECT *, count(*) OVER (PARTITION BY role, name) AS n_apps,
    (
        SELECT min(tagid)
        FROM store_tags
        WHERE mentions.role = 'tag'
            AND lower(regexp_replace(store_tags.name, '\A[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+\z', '', 'g'))
                = lower(regexp_replace(mentions.name, '\A[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+\z', '', 'g'))
    ) AS tagid
FROM mentions
