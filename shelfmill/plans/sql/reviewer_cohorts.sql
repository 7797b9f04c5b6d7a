WITH $reviews,
signed AS (
    SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY author_id))::DATE AS cohort_month
    FROM reviews
    WHERE author_id IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT author_id) AS n_members FROM signed GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INT AS months_later,
    count(DISTINCT author_id) AS n_authors, count(*) AS n_reviews, n_authors / n_members AS retained
FROM signed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, n_members
