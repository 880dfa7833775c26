-- Each viewer's runs of days that lie at most a week apart.
WITH days AS (
    SELECT
        user_id,
        streaming_date,
        streaming_date - lag(streaming_date) OVER (PARTITION BY user_id ORDER BY streaming_date)
            AS gap
    FROM streaming_txns
    WHERE user_id IS NOT NULL AND streaming_date IS NOT NULL
    GROUP BY user_id, streaming_date
)
SELECT
    user_id,
    min(streaming_date) AS first_day,
    max(streaming_date) AS last_day,
    count(*) AS active_days
FROM (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY user_id ORDER BY streaming_date) AS spell
    FROM days
)
GROUP BY user_id, spell
