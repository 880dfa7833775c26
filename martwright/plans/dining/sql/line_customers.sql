-- The customer details of each line that is not anonymous.
SELECT
    line_no,
    nullif(nullif(customer_name, ''), 'N/A') AS cust_name,
    nullif(nullif(customer_phone, ''), 'N/A') AS cust_phone,
    nullif(nullif(customer_email, ''), 'N/A') AS cust_email,
    coalesce(lower(loyalty_member) IN ('true', '1'), false) AS loyalty_member
FROM raw_visits
WHERE coalesce(cust_name, cust_phone, cust_email) IS NOT NULL
