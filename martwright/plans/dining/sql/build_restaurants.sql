-- The extract's restaurants, located by the best row of the master.
WITH spellings AS (
    SELECT restaurant AS rest_name, row_number() OVER (ORDER BY min(line_no)) AS rest_id
    FROM raw_visits
    WHERE length(restaurant) BETWEEN 1 AND 100
    GROUP BY restaurant
),
matches AS (
    SELECT rest_id, 1 AS tier, m.*
    FROM spellings
    JOIN restaurants m ON trim(lower(rname), E' \t\r\n') = trim(lower(rest_name), E' \t\r\n')
    UNION ALL
    SELECT rest_id, 2, m.*
    FROM spellings
    JOIN restaurants m ON contains(lower(rname), lower(rest_name))
),
best AS (
    SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY rest_id ORDER BY tier, row_no) = 1
)
SELECT
    rest_id,
    rest_name,
    coalesce(city, 'Unknown') AS city,
    coalesce(state, 'XX') AS state,
    tier IS NULL OR coalesce(lower(has_service) = 'yes', false) AS has_service,
    coalesce(tier, 0) AS match_tier
FROM spellings
LEFT JOIN best USING (rest_id)
