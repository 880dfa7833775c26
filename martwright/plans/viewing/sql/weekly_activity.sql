-- Events, hours and active days per week of 2025.
-- Uses: named_facts
SELECT
    week_of_year AS week_number,
    CAST(sum(events) AS BIGINT) AS total_events,
    CAST(CAST(round(sum(secs) / 36) AS BIGINT) * 0.01 AS DECIMAL(28, 2)) AS total_streaming_hours,
    count(DISTINCT full_date) AS active_days
FROM named_facts
WHERE year = 2025
GROUP BY week_of_year
