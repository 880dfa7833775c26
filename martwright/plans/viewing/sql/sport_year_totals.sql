-- Hours and events per sport and year. A hundredth of an hour is 36 seconds.
-- Uses: named_facts
SELECT
    *,
    CAST(row_number() OVER (
        PARTITION BY year ORDER BY total_streaming_hours DESC, sport_name
    ) AS INT) AS hours_rank,
    CAST(row_number() OVER (PARTITION BY year ORDER BY total_events DESC, sport_name) AS INT)
        AS events_rank
FROM (
    SELECT
        sport_name,
        year,
        CAST(sum(events) AS BIGINT) AS total_events,
        CAST(CAST(round(sum(secs) / 36) AS BIGINT) * 0.01 AS DECIMAL(28, 2))
            AS total_streaming_hours
    FROM named_facts
    WHERE sport_name IS NOT NULL
    GROUP BY sport_name, year
)
