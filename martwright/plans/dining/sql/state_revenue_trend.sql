-- The yearly net revenue in Florida.
-- Uses: build_restaurants, loaded_sales
SELECT year, CAST(sum(net) AS DECIMAL(28, 4)) AS total_revenue
FROM loaded_sales
JOIN build_restaurants USING (rest_id)
WHERE state = 'FL'
GROUP BY year
