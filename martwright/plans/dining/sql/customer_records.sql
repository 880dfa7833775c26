-- Each distinct set of customer details. A valid one names the first line of its contact's holder.
-- Uses: line_customers
WITH records AS (
    SELECT
        cust_name, cust_phone, cust_email, loyalty_member,
        min(line_no) AS first_line_no,
        count(*) AS line_count,
        (length(cust_name) > 100 OR length(cust_email) > 100 OR length(cust_phone) > 20)
            IS NOT TRUE AS is_valid
    FROM line_customers
    GROUP BY cust_name, cust_phone, cust_email, loyalty_member
)
SELECT
    *,
    CASE
        WHEN NOT is_valid THEN NULL
        WHEN cust_phone IS NULL OR cust_email IS NULL THEN first_line_no
        ELSE min(first_line_no) OVER (PARTITION BY is_valid, cust_phone, cust_email)
    END AS holder_line_no
FROM records
