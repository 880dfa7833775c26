-- The daily fact.
-- Uses: viewings
SELECT
    row_number() OVER (ORDER BY date_pk, country_pk, sport_pk, device_type NULLS FIRST) AS fact_pk,
    streaming_year, date_pk, country_pk, sport_pk, device_type,
    CAST(sum(secs) AS BIGINT) AS streaming_time_sec,
    count(*) AS streaming_event_count
FROM viewings
GROUP BY streaming_year, date_pk, country_pk, sport_pk, device_type
