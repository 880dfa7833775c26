-- Events, seconds and viewers for every subset of year, country, sport and device.
-- Uses: viewings
SELECT
    CAST(grouping(streaming_year, country_pk, sport_pk, device_type) AS INT) AS rolled_up,
    streaming_year, country_pk, sport_pk, device_type,
    count(*) AS total_events,
    CAST(sum(secs) AS BIGINT) AS total_seconds,
    count(DISTINCT user_id) AS viewers
FROM viewings
GROUP BY CUBE (streaming_year, country_pk, sport_pk, device_type)
HAVING count(*) > 0
