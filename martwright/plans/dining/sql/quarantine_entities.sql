-- The restaurant, server and customer records that are kept out.
-- Uses: server_records, customer_records, build_customers
SELECT
    'restaurant' AS entity,
    min(line_no) AS first_line_no,
    'invalid' AS reason,
    CAST(NULL AS BIGINT) AS kept_cust_id,
    count(*) AS line_count
FROM raw_visits
WHERE length(restaurant) > 100
GROUP BY restaurant
UNION ALL
SELECT 'server', first_line_no, 'invalid', NULL, line_count FROM server_records WHERE NOT is_valid
UNION ALL
SELECT
    'customer', r.first_line_no, if(is_valid, 'duplicate_contact', 'invalid'), cust_id, line_count
FROM customer_records r
LEFT JOIN build_customers c ON c.first_line_no = r.holder_line_no
WHERE r.holder_line_no IS DISTINCT FROM r.first_line_no
