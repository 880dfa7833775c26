-- Each year's amounts by restaurant, city, state and the whole group.
-- Uses: build_restaurants, loaded_sales
SELECT
    CASE grouping(state, city, rest_name)
        WHEN 0 THEN 'restaurant' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all'
    END AS grain,
    year, state, city, rest_name,
    count(*) AS visits,
    CAST(sum(s.gross) AS DECIMAL(28, 2)) AS gross,
    CAST(sum(s.net) AS DECIMAL(28, 4)) AS net,
    CAST(sum(s.gross + tip) AS DECIMAL(28, 2)) AS total_paid
FROM loaded_sales s
JOIN build_restaurants USING (rest_id)
GROUP BY year, ROLLUP (state, city, rest_name)
