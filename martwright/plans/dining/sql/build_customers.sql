-- The customer records that hold their own contact.
-- Uses: customer_records
SELECT
    row_number() OVER (ORDER BY first_line_no) AS cust_id,
    first_line_no, cust_name, cust_phone, cust_email, loyalty_member
FROM customer_records
WHERE holder_line_no = first_line_no
