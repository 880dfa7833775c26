-- The fact with its calendar attributes, and the names of its known sports and countries.
-- Uses: viewing_star_load, calendar_days, build_dim_sport
SELECT
    full_date, year, week_of_year, day_of_week, sport_name,
    country AS country_name,
    streaming_time_sec AS secs,
    streaming_event_count AS events
FROM viewing_star_load
JOIN calendar_days USING (date_pk)
LEFT JOIN build_dim_sport USING (sport_pk)
LEFT JOIN countries ON country_id = country_pk AND country_id > 0
