-- The operational feed's transactions, viewers and active days per week.
-- Uses: calendar_days
SELECT
    year,
    week_of_year AS week_number,
    count(DISTINCT (transaction_id, asset_id, streaming_date)) AS total_events,
    count(DISTINCT user_id) AS viewers,
    count(DISTINCT streaming_date) AS active_days
FROM streaming_txns
JOIN calendar_days ON full_date = streaming_date
WHERE user_id IS NOT NULL
GROUP BY year, week_of_year
