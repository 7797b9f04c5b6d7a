WITH $visits
SELECT appid, name, type, required_age AS require_age,
    [try_cast(regexp_extract(id, '\A[0-9]{1,18}\z') AS BIGINT) FOR id IN dlc_list] AS dlc_list,
    price_overview.currency AS currency, price AS original_price,
    about_the_game AS description, nullif(pc_requirements, 'None') AS pc_requirements,
    try_cast(regexp_extract(user_review.review_count, '\A[0-9]{1,9}\z') AS INT) AS review_count,
    try_cast(regexp_extract(user_review.rating_value, '\A[0-9]{1,9}\z') AS INT) AS rating_value,
    try_cast(regexp_extract(user_review.best_rating, '\A[0-9]{1,9}\z') AS INT) AS best_rating,
    try_cast(regexp_extract(user_review.worst_rating, '\A[0-9]{1,9}\z') AS INT) AS worst_rating,
    user_review.status AS review_status, release_date, publishers, developers, genres, user_tags
FROM apps
