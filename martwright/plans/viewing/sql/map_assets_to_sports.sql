-- Each asset's first sport, with its key.
-- Uses: build_dim_sport
WITH firsts AS (
    SELECT
        asset_id, first(sport ORDER BY row_no) AS sport_name, count(DISTINCT [sport]) AS sport_count
    FROM assets
    WHERE asset_id IS NOT NULL
    GROUP BY asset_id
)
SELECT asset_id, sport_name, coalesce(sport_pk, 0) AS sport_pk, sport_count
FROM firsts
LEFT JOIN build_dim_sport USING (sport_name)
