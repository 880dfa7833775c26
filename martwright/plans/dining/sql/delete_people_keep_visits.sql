-- Each visit's ids once the servers and customers who were gone by 2022 are deleted.
-- Uses: build_servers, dining_load
SELECT
    visit_id,
    if(server_cleared, NULL, server_id) AS server_id,
    if(customer_cleared, NULL, cust_id) AS cust_id,
    server_cleared,
    customer_cleared
FROM (
    SELECT
        visit_id, server_id, cust_id,
        coalesce(work_end < DATE '2022-01-01', false) AS server_cleared,
        cust_id IS NOT NULL AND max(visit_date) OVER (PARTITION BY cust_id) < DATE '2022-01-01'
            AS customer_cleared
    FROM dining_load
    LEFT JOIN build_servers USING (server_id)
)
