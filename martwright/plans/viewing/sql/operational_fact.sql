-- The daily fact of the operational feed alone, whose copies never lose to the CSV feed.
-- Uses: viewings
SELECT
    date_pk, country_pk, sport_pk, device_type,
    CAST(sum(secs) AS BIGINT) AS streaming_time_sec,
    count(*) AS streaming_event_count
FROM viewings
WHERE source_system = 'sqlite'
GROUP BY date_pk, country_pk, sport_pk, device_type
