-- The ids in visit calls that have no parent row.
-- Uses: build_restaurants, build_servers, build_customers
SELECT call_no, 'rest_id' AS column_name, rest_id AS missing_id
FROM visit_calls ANTI JOIN build_restaurants USING (rest_id)
WHERE rest_id IS NOT NULL
UNION ALL
SELECT call_no, 'server_id', server_id
FROM visit_calls ANTI JOIN build_servers USING (server_id)
WHERE server_id IS NOT NULL
UNION ALL
SELECT call_no, 'cust_id', cust_id
FROM visit_calls ANTI JOIN build_customers USING (cust_id)
WHERE cust_id IS NOT NULL
UNION ALL
SELECT call_no, 'meal_type', meal_type FROM visit_calls WHERE meal_type NOT BETWEEN 1 AND 4
UNION ALL
SELECT call_no, 'method_id', method_id FROM visit_calls WHERE method_id NOT BETWEEN 1 AND 3
