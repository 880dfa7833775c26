-- Each order's visit and restaurant, under their old and new ids.
-- Uses: build_restaurants, dining_load
SELECT
    order_id,
    v.visit_id AS old_visit_id,
    row_number() OVER (ORDER BY visit_date, visit_time NULLS FIRST, v.visit_id) AS visit_id,
    v.rest_id AS old_rest_id,
    new_id AS rest_id
FROM dining_load v
JOIN (
    SELECT rest_id, row_number() OVER (ORDER BY state, rest_name) AS new_id FROM build_restaurants
) USING (rest_id)
