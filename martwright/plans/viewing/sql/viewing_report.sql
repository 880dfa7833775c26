-- The headline figures of the seven sections of the audience report.
-- Uses: sport_year_totals, weekly_activity, member_metrics, member_weekdays
WITH lines (section, member, week, weekday, year, events, hrs) AS (
    SELECT unnest(['sport_hours', 'sport_events']), sport_name, NULL, NULL, year, total_events,
        total_streaming_hours
    FROM sport_year_totals
    UNION ALL
    SELECT 'weeks', CAST(week_number AS TEXT), week_number, NULL, NULL, total_events,
        total_streaming_hours
    FROM weekly_activity
    UNION ALL
    SELECT if(kind = 'sport_name', 'sports', 'countries'), member, NULL, NULL, NULL, total_streams,
        total_streaming_hours
    FROM member_metrics
    UNION ALL
    SELECT replace(kind, '_name', '_days'), member, NULL, day_of_week, NULL, total_events,
        total_streaming_hours
    FROM member_weekdays
),
leaders AS (
    SELECT
        section,
        coalesce(weekday, member) AS leader,
        CAST(sum(events) AS BIGINT) AS leader_events,
        CAST(sum(hrs) AS DECIMAL(28, 2)) AS leader_hours
    FROM lines
    GROUP BY section, member, week, weekday
    QUALIFY row_number() OVER (
        PARTITION BY section
        ORDER BY
            if(section = 'sport_hours' OR weekday IS NOT NULL, leader_hours, leader_events) DESC,
            week, member, weekday
    ) = 1
),
totals AS (
    SELECT
        section,
        count(DISTINCT member) AS n,
        CAST(sum(events) AS BIGINT) AS total_events,
        CAST(sum(hrs) AS DECIMAL(28, 2)) AS total_hours,
        CAST(total_hours * 100 AS BIGINT) AS hundredths,
        min(year) AS first_year,
        max(year) AS last_year
    FROM lines
    GROUP BY section
)
SELECT
    section,
    coalesce(n, 0) AS members,
    total_events,
    total_hours,
    CAST((total_events * 200 + n) // (2 * n) * 0.01 AS DECIMAL(28, 2)) AS mean_events,
    CAST(sign(hundredths) * ((abs(hundredths) * 2 + n) // (2 * n)) * 0.01 AS DECIMAL(28, 2))
        AS mean_hours,
    leader, leader_events, leader_hours, first_year, last_year
FROM unnest(
    ['sport_hours', 'sport_events', 'weeks', 'sports', 'countries', 'sport_days', 'country_days']
) sections (section)
LEFT JOIN totals USING (section)
LEFT JOIN leaders USING (section)
