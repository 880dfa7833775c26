-- The ten most watched assets of each country and year.
-- Uses: viewings
SELECT
    streaming_year AS year,
    country_id,
    CAST(row_number() OVER (
        PARTITION BY streaming_year, country_id ORDER BY sum(secs) DESC, asset_id
    ) AS INT) AS asset_rank,
    asset_id,
    CAST(sum(secs) // 60 AS BIGINT) AS total_minutes,
    count(*) AS total_events,
    count(DISTINCT user_id) AS viewers
FROM viewings
WHERE country_id IS NOT NULL AND asset_id IS NOT NULL
GROUP BY streaming_year, country_id, asset_id
QUALIFY asset_rank <= 10
