-- The pools of restaurants that shared employees connect. A route is a pool and a number of hops,
-- and each step hands an employee's best route to all their restaurants.
-- Uses: build_restaurants
WITH RECURSIVE postings AS (
    SELECT DISTINCT rest_id, server_emp_id
    FROM raw_visits
    JOIN build_restaurants ON rest_name = restaurant
    WHERE server_emp_id <> ''
),
routes (rest_id, route) USING KEY (rest_id) AS (
    SELECT rest_id, [rest_id, 0] FROM build_restaurants
    UNION ALL
    SELECT rest_id, min(offered)
    FROM (
        SELECT server_emp_id, min([route[1], route[2] + 1]) AS offered
        FROM routes
        JOIN postings USING (rest_id)
        GROUP BY server_emp_id
    )
    JOIN postings USING (server_emp_id)
    JOIN recurring.routes held USING (rest_id)
    WHERE offered < held.route
    GROUP BY rest_id
)
SELECT
    rest_id,
    route[1] AS pool_id,
    count(*) OVER (PARTITION BY route[1]) AS pool_size,
    CAST(route[2] AS INT) AS hops
FROM routes
