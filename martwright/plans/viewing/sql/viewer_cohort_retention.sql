-- How many of each month's first-time viewers are active in each later month.
-- Uses: viewings
WITH cohorts AS (
    SELECT
        user_id,
        CAST(date_trunc('month', min(streaming_date)) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM viewings
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, streaming_date) AS INT) AS months_since,
    count(DISTINCT user_id) AS active_users,
    cohort_size,
    active_users / cohort_size AS retention
FROM viewings
JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
