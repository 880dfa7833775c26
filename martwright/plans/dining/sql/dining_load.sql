-- Each accepted line as a visit with its order and payment.
-- Uses: clean_visit_dates, clean_visit_values, quarantine_visits, build_restaurants
-- Uses: map_employees_to_servers, line_customers, build_customers
WITH guests AS (
    SELECT line_no, max(cust_id) AS cust_id
    FROM line_customers l
    JOIN build_customers c
        ON l.cust_name IS NOT DISTINCT FROM c.cust_name
        AND l.cust_phone IS NOT DISTINCT FROM c.cust_phone
        AND l.cust_email IS NOT DISTINCT FROM c.cust_email
    GROUP BY line_no
),
accepted AS (
    SELECT row_number() OVER (ORDER BY line_no) AS visit_id, line_no, restaurant, server_emp_id
    FROM raw_visits
    WHERE line_no NOT IN (SELECT line_no FROM quarantine_visits)
)
SELECT
    visit_id, line_no, visit_id AS order_id, visit_id AS pay_id, rest_id, server_id, cust_id,
    visit_date, visit_time, wait_time, party_size, gender, meal_type, ordered_alcohol, food_bill,
    alcohol_bill, method_id, tip, discount
FROM accepted
JOIN clean_visit_dates USING (line_no)
JOIN clean_visit_values USING (line_no)
JOIN build_restaurants ON rest_name = restaurant
LEFT JOIN map_employees_to_servers USING (server_emp_id)
LEFT JOIN guests USING (line_no)
