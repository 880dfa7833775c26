-- Each restaurant's revenue and means in the two latest years. The means are rounded in whole
-- numbers, since DuckDB divides decimals as doubles.
-- Uses: build_restaurants, loaded_sales
WITH totals AS (
    SELECT rest_id, sum(net) AS net, count(*) AS n, sum(party_size) AS guests
    FROM loaded_sales
    WHERE year IN (SELECT DISTINCT year FROM loaded_sales ORDER BY year DESC LIMIT 2)
    GROUP BY rest_id
)
SELECT
    rest_id,
    rest_name,
    CAST(round(net, 2) AS DECIMAL(28, 2)) AS total_revenue,
    CAST((CAST(net * 10000 AS BIGINT) + 50 * n) // (100 * n) * 0.01 AS DECIMAL(18, 2))
        AS avg_per_party,
    CAST((CAST(guests AS BIGINT) * 200 + n) // (2 * n) * 0.01 AS DECIMAL(18, 2)) AS avg_party_size
FROM build_restaurants
LEFT JOIN totals USING (rest_id)
WHERE n IS NOT NULL OR NOT EXISTS (FROM loaded_sales)
