-- The rows of each table of both warehouses after a load, and the sums that control it.
-- Uses: build_servers, build_restaurant_servers, dining_load
-- Uses: build_dim_sport, calendar_days, viewing_star_load
WITH figures (table_name, stored_rows, total) AS (
    SELECT 'order', count(*), coalesce(sum(food_bill + alcohol_bill), 0) FROM dining_load
    UNION ALL SELECT 'payment', count(*), coalesce(sum(tip), 0) FROM dining_load
    UNION ALL SELECT 'visit', count(*), coalesce(sum(rest_id), 0)::BIGINT FROM dining_load
    UNION ALL SELECT 'fact', count(*), coalesce(sum(streaming_time_sec), 0)::BIGINT
        FROM viewing_star_load
    UNION ALL SELECT 'restaurant', count(*), NULL FROM build_restaurants
    UNION ALL SELECT 'server', count(*), NULL FROM build_servers
    UNION ALL SELECT 'restaurant_server', count(*), NULL FROM build_restaurant_servers
    UNION ALL SELECT 'customer', count(*), NULL FROM build_customers
    UNION ALL SELECT 'dim_country', count(*), NULL FROM countries
    UNION ALL SELECT 'dim_sport', count(*), NULL FROM build_dim_sport
    UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar_days
    UNION ALL SELECT 'meal', 4, NULL
    UNION ALL SELECT 'payment_type', 3, NULL
)
SELECT table_name, stored_rows, CAST(total AS DECIMAL(38, 2)) AS control_total FROM figures
