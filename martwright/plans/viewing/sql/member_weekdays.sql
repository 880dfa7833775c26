-- The viewing of each sport and each country by day of the week, from 2023 on.
-- Uses: member_facts
SELECT
    kind,
    member,
    day_of_week,
    CAST(sum(events) AS BIGINT) AS total_events,
    CAST(CAST(round(sum(secs) / 36) AS BIGINT) * 0.01 AS DECIMAL(28, 2)) AS total_streaming_hours,
    count(DISTINCT full_date) AS number_of_days
FROM member_facts
WHERE year >= 2023
GROUP BY kind, member, day_of_week
