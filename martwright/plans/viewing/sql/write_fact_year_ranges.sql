-- What each of the six ranges of years holds.
-- Uses: viewing_star_load
SELECT
    range_name,
    count(fact_pk) AS fact_rows,
    CAST(coalesce(sum(streaming_event_count), 0) AS BIGINT) AS total_events,
    CAST(coalesce(sum(streaming_time_sec), 0) AS BIGINT) AS total_seconds,
    min(date_pk) AS first_date_pk,
    max(date_pk) AS last_date_pk
FROM (
    VALUES ('p2021', 0, 2021), ('p2022', 2022, 2022), ('p2023', 2023, 2023),
        ('p2024', 2024, 2024), ('p2025', 2025, 2025), ('pFuture', 2026, 9999)
) spans (range_name, first_year, last_year)
LEFT JOIN viewing_star_load ON streaming_year BETWEEN first_year AND last_year
GROUP BY range_name
