-- The five validations of the fact, and their summary.
-- Uses: viewing_star_load, calendar_days, build_dim_sport
WITH fact AS (
    SELECT *, streaming_time_sec AS secs, streaming_event_count AS events FROM viewing_star_load
),
faults (check_name, n) AS (
    SELECT 'references',
        count(*) FILTER (country_pk NOT IN (SELECT country_id FROM countries))
        + count(*) FILTER (date_pk NOT IN (SELECT date_pk FROM calendar_days))
        + count(*) FILTER (sport_pk NOT IN (SELECT sport_pk FROM build_dim_sport UNION SELECT 0))
    FROM fact
    UNION ALL
    SELECT 'nulls', 4 * count(*) - count(date_pk) - count(country_pk) - count(secs) - count(events)
    FROM fact
    UNION ALL
    SELECT 'positive_measures', count(*) FILTER (secs <= 0) + count(*) FILTER (events <= 0)
    FROM fact
),
results (check_name, observed, lowest, highest, passed) AS (
    SELECT check_name, CAST(n AS DOUBLE), NULL, NULL, n = 0 FROM faults
    UNION ALL
    SELECT 'seconds_per_event', avg(secs / events), min(secs / events), max(secs / events),
        (avg(secs / events) BETWEEN 1000 AND 10000) IS TRUE
    FROM fact
    WHERE events > 0
    UNION ALL
    SELECT 'country_balance', max(n) / min(n), min(n), max(n), (max(n) / min(n) <= 50) IS TRUE
    FROM (SELECT sum(events) AS n FROM fact GROUP BY country_pk)
)
FROM results
UNION ALL
SELECT 'summary', count(*) FILTER (passed), NULL, NULL, bool_and(passed) FROM results
