-- The rows that go with the restaurants of unknown state.
-- Uses: build_restaurants, build_restaurant_servers, dining_load
SELECT table_name, rest_id, row_id
FROM (
    SELECT 'restaurant' AS table_name, rest_id, rest_id AS row_id FROM build_restaurants
    UNION ALL SELECT 'restaurant_server', rest_id, server_id FROM build_restaurant_servers
    UNION ALL SELECT 'visit', rest_id, visit_id FROM dining_load
    UNION ALL SELECT 'order', rest_id, order_id FROM dining_load
    UNION ALL SELECT 'payment', rest_id, pay_id FROM dining_load
)
WHERE rest_id IN (SELECT rest_id FROM build_restaurants WHERE state = 'XX')
