-- Each sport's events on every day, with trailing and year-to-date totals.
-- Uses: named_facts, calendar_days
WITH daily AS (
    SELECT
        sport_name, full_date, days.year,
        coalesce(sum(events), 0) AS events, coalesce(sum(secs), 0) AS secs
    FROM (
        SELECT *, unnest((SELECT list_distinct(list(sport_name)) FROM named_facts)) AS sport_name
        FROM calendar_days
    ) days
    LEFT JOIN named_facts USING (sport_name, full_date)
    GROUP BY sport_name, full_date, days.year
)
SELECT
    sport_name,
    full_date,
    CAST(events AS BIGINT) AS day_events,
    CAST(sum(events) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS events_7d,
    CAST(sum(secs) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) AS BIGINT) AS seconds_28d,
    CAST(sum(events) OVER (PARTITION BY sport_name, year ORDER BY full_date) AS BIGINT)
        AS events_ytd
FROM daily
WINDOW by_day AS (PARTITION BY sport_name ORDER BY full_date)
