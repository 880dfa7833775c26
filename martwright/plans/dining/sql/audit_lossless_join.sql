-- Per extract column, the accepted lines whose value the tables kept, lost, added or changed.
-- Uses: dining_load, build_servers
WITH audited AS (
    SELECT
        ['restaurant', 'server_name', 'server_birth_date', 'start_date_hired', 'end_date_hired',
            'hourly_rate', 'server_tin', 'customer_name', 'customer_phone', 'customer_email',
            'loyalty_member', 'meal_type', 'payment_method'] AS names
),
lines AS (
    SELECT
        (FROM audited) AS names,
        [l.restaurant, l.server_name, d.birth_date::TEXT, d.work_start::TEXT, d.work_end::TEXT,
            try_cast(
                regexp_extract(l.hourly_rate, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)
            )::TEXT,
            l.server_tin, customer_name, customer_phone, customer_email,
            coalesce(lower(l.loyalty_member) IN ('true', '1'), false)::TEXT, l.meal_type,
            payment_method] AS written,
        [rest_name, s.server_name, s.birth_date::TEXT, s.work_start::TEXT, s.work_end::TEXT,
            s.hourly_rate::TEXT, tin, cust_name, cust_phone, cust_email,
            coalesce(c.loyalty_member, false)::TEXT,
            ['Breakfast', 'Lunch', 'Dinner', 'Take-Out'][v.meal_type],
            ['Mobile Payment', 'Cash', 'Credit Card'][method_id]] AS rebuilt
    FROM dining_load v
    JOIN raw_visits l USING (line_no)
    JOIN clean_visit_dates d USING (line_no)
    JOIN build_restaurants USING (rest_id)
    LEFT JOIN build_servers s USING (server_id)
    LEFT JOIN build_customers c USING (cust_id)
),
cells AS (
    SELECT
        unnest(names) AS column_name,
        nullif(nullif(unnest(written), ''), 'N/A') AS before,
        nullif(nullif(unnest(rebuilt), ''), 'N/A') AS after,
        true AS is_cell
    FROM lines
)
SELECT
    column_name,
    count(is_cell) FILTER (before IS NOT DISTINCT FROM after) AS kept_lines,
    count(before) FILTER (after IS NULL) AS lost_lines,
    count(after) FILTER (before IS NULL) AS added_lines,
    count(*) FILTER (before != after) AS changed_lines
FROM (SELECT unnest(names) AS column_name FROM audited) LEFT JOIN cells USING (column_name)
GROUP BY column_name
