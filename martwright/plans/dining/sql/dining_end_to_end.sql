-- Each table's rows after the load, and after both kinds of calls.
-- Uses: build_restaurant_servers, store_visits, store_new_visits
WITH counts (names, loaded, added) AS (
    SELECT ['restaurant'], count(*),
        (SELECT count(*) FROM get_or_create_restaurants WHERE action = 'created')
    FROM build_restaurants
    UNION ALL
    SELECT ['server'], count(*),
        (SELECT count(*) FROM get_or_create_servers WHERE action = 'created')
    FROM build_servers
    UNION ALL
    SELECT ['restaurant_server'], count(*),
        (SELECT count(linked_rest_id) FROM get_or_create_servers)
    FROM build_restaurant_servers
    UNION ALL
    SELECT ['customer'], count(*),
        (SELECT count(*) FROM get_or_create_customers WHERE action = 'created')
    FROM build_customers
    UNION ALL
    SELECT ['visit', 'order', 'payment'], count(*),
        (SELECT count(visit_id) FROM store_visits) + (SELECT count(visit_id) FROM store_new_visits)
    FROM dining_load
    UNION ALL
    VALUES (['meal'], 4, 0), (['payment_type'], 3, 0)
)
SELECT unnest(names) AS table_name, loaded AS loaded_rows, loaded + added AS final_rows FROM counts
