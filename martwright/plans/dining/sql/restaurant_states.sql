-- The states with their number of restaurants.
-- Uses: build_restaurants
SELECT state, count(*) AS restaurants FROM build_restaurants GROUP BY state
