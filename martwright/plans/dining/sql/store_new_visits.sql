-- Each new-visit call's outcome and ids.
-- Uses: dining_load, calls_with_valid_values
-- Uses: get_or_create_restaurants, get_or_create_servers, get_or_create_customers
WITH handled AS (
    SELECT
        call_no,
        CASE
            WHEN r.action = 'failed' THEN 'restaurant'
            WHEN s.action = 'failed' THEN 'server'
            WHEN c.action = 'failed' THEN 'customer'
            WHEN call_no IN (SELECT call_no FROM calls_with_valid_values WHERE kind = 'new')
                THEN 'stored'
            ELSE 'visit'
        END AS outcome,
        rest_id, server_id, cust_id
    FROM get_or_create_restaurants r
    LEFT JOIN get_or_create_servers s USING (call_no)
    LEFT JOIN get_or_create_customers c USING (call_no)
)
SELECT
    *,
    CASE WHEN outcome = 'stored' THEN
        (SELECT count(*) FROM dining_load)
        + row_number() OVER (PARTITION BY outcome ORDER BY call_no)
    END AS visit_id
FROM handled
