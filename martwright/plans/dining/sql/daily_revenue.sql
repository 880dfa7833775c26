-- Each restaurant's visits, guests, revenue and tips per day.
-- Uses: build_restaurants, loaded_sales
SELECT
    rest_name,
    visit_date,
    count(*) AS visits,
    CAST(sum(party_size) AS BIGINT) AS guests,
    CAST(sum(net) AS DECIMAL(28, 4)) AS net_revenue,
    CAST(sum(tip) AS DECIMAL(28, 2)) AS total_tips
FROM loaded_sales
JOIN build_restaurants USING (rest_id)
GROUP BY rest_name, visit_date
