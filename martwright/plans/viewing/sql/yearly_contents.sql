-- The fact's rows, measures and keys per year.
-- Uses: viewing_star_load
SELECT
    streaming_year,
    count(*) AS fact_rows,
    CAST(sum(streaming_event_count) AS BIGINT) AS total_events,
    CAST(sum(streaming_time_sec) AS BIGINT) AS total_seconds,
    min(fact_pk) AS first_fact_pk,
    max(fact_pk) AS last_fact_pk
FROM viewing_star_load
GROUP BY streaming_year
