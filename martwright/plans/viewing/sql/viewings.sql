-- The staged transactions inside the calendar, with their country, sport and seconds.
-- Uses: stage_transactions, map_users_to_countries, map_assets_to_sports
SELECT
    t.*,
    CAST(year(streaming_date) AS INT) AS streaming_year,
    CAST(strftime(streaming_date, '%Y%m%d') AS INT) AS date_pk,
    country_id,
    coalesce(country_id, 0) AS country_pk,
    sport_name,
    coalesce(sport_pk, 0) AS sport_pk,
    60 * CAST(coalesce(minutes_streamed, 0) AS BIGINT) AS secs
FROM stage_transactions t
LEFT JOIN map_users_to_countries USING (user_id)
LEFT JOIN map_assets_to_sports USING (asset_id)
WHERE streaming_date BETWEEN DATE '2019-01-01' AND DATE '2025-12-31'
