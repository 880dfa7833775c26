-- The key values that occur with several combinations of the columns they should determine.
WITH lines AS (
    SELECT
        line_no,
        nullif(nullif(COLUMNS(* EXCLUDE (line_no, loyalty_member)), ''), 'N/A') AS "\0",
        if(lower(loyalty_member) IN ('true', '1'), 'yes', 'no') AS loyal
    FROM raw_visits
),
master AS (
    SELECT row_no, nullif(nullif(COLUMNS(* EXCLUDE (row_no)), ''), 'N/A') AS "\0" FROM restaurants
),
claims (dependency, place, parts, dependents) AS (
    SELECT 'restaurant', row_no, [rname], [city, state, has_service] FROM master
    UNION ALL
    SELECT 'employee', line_no, [server_emp_id],
        [server_name, server_birth_date, start_date_hired, end_date_hired, hourly_rate, server_tin]
    FROM lines
    UNION ALL
    SELECT 'contact', line_no, [customer_phone, customer_email], [customer_name, loyal] FROM lines
    UNION ALL
    SELECT 'email', line_no, [customer_email], [customer_name, customer_phone, loyal] FROM lines
    UNION ALL
    SELECT 'visit', line_no, [restaurant, visit_date, visit_time, server_emp_id],
        [
            server_name, server_birth_date, start_date_hired, end_date_hired, hourly_rate,
            server_tin, customer_name, customer_phone, customer_email, loyal, wait_time, party_size,
            genders, meal_type, ordered_alcohol, food_bill, alcohol_bill, payment_method,
            tip_amount, discount_applied
        ]
    FROM lines
)
SELECT
    dependency,
    min(place) AS first_row,
    array_to_string(parts, '|') AS determinant,
    count(DISTINCT dependents) AS variants,
    count(*) AS row_count
FROM claims
WHERE list_count(parts) = len(parts)
GROUP BY dependency, parts
HAVING variants > 1
