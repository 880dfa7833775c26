-- Which server works at which restaurant.
-- Uses: build_restaurants, map_employees_to_servers
SELECT rest_id, server_id, count(*) AS line_count
FROM raw_visits v
JOIN build_restaurants ON rest_name = restaurant
JOIN map_employees_to_servers USING (server_emp_id)
WHERE v.server_name NOT IN ('', 'N/A')
GROUP BY rest_id, server_id
