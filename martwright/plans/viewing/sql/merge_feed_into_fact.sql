-- The fact after the CSV feed is merged into that of the operational feed.
-- Uses: viewings
SELECT
    row_number() OVER (
        ORDER BY merge_action = 'inserted', date_pk, country_pk, sport_pk, device_type NULLS FIRST
    ) AS fact_pk,
    *
FROM (
    SELECT
        streaming_year, date_pk, country_pk, sport_pk, device_type,
        CAST(sum(secs) AS BIGINT) AS streaming_time_sec,
        count(*) AS streaming_event_count,
        CASE
            WHEN bool_and(source_system = 'csv') THEN 'inserted'
            WHEN bool_or(source_system = 'csv') THEN 'updated'
            ELSE 'unchanged'
        END AS merge_action
    FROM viewings
    GROUP BY streaming_year, date_pk, country_pk, sport_pk, device_type
)
