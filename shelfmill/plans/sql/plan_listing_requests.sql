WITH walks AS (SELECT tagid, count(DISTINCT page_no) AS n FROM listing_responses GROUP BY tagid, run_id),
planned AS (
    SELECT tagid, unnest(range(coalesce(max(n), 1))) AS page
    FROM store_tags LEFT JOIN walks USING (tagid)
    GROUP BY tagid
)
SELECT tagid, page::INT AS page_no, page * 5000 AS start_at,
    'cc=VN&l=english&start=' || (page * 5000) || '&count=5000&flavor=contenthub_all&strContentHubType=tags'
        || '&nContentHubTagID=' || tagid
        || '&bContentHubDiscountedOnly=False&bAllowDemos=False&return_capsules=True' AS query_string
FROM planned
