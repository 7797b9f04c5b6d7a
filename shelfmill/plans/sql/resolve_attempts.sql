WITH tries AS (
    SELECT DISTINCT *, coalesce(status >= 400, true) AS failed
    FROM review_responses
    WHERE attempt BETWEEN 1 AND 5
)
SELECT appid, page_no, attempt, status, failed,
    (row_number() OVER (PARTITION BY appid, page_no ORDER BY attempt))::INT AS n_tries, body
FROM tries
QUALIFY row_number() OVER (PARTITION BY appid, page_no ORDER BY failed, if(failed, -attempt, attempt)) = 1
