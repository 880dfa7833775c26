-- Four counts and four sums of the extract, beside those of the loaded tables.
-- Uses: clean_visit_values, build_restaurants, build_servers, build_customers, dining_load
WITH figures (check_name, written, loaded) AS (
    SELECT 'restaurants', count(DISTINCT coalesce(restaurant, '')),
        (SELECT count(*) FROM build_restaurants)
    FROM raw_visits
    UNION ALL
    SELECT 'customers',
        count(DISTINCT [concat(customer_name), concat(customer_phone), concat(customer_email)]),
        (SELECT count(*) FROM build_customers)
    FROM raw_visits
    WHERE concat(customer_name, customer_phone, customer_email) <> ''
    UNION ALL
    SELECT 'servers', count(DISTINCT coalesce(server_emp_id, '')),
        (SELECT count(*) FROM build_servers)
    FROM raw_visits
    WHERE server_name NOT IN ('', 'N/A')
    UNION ALL
    SELECT 'visits', count(*), (SELECT count(*) FROM dining_load) FROM raw_visits
    UNION ALL
    SELECT 'food_bill', sum(food_bill), (SELECT sum(food_bill) FROM dining_load)
    FROM clean_visit_values
    UNION ALL
    SELECT 'alcohol_bill', sum(alcohol_bill), (SELECT sum(alcohol_bill) FROM dining_load)
    FROM clean_visit_values
    UNION ALL
    SELECT 'tip', sum(tip), (SELECT sum(tip) FROM dining_load) FROM clean_visit_values
    UNION ALL
    SELECT 'total_spent',
        sum(coalesce(food_bill, 0) + coalesce(alcohol_bill, 0) + coalesce(tip, 0)),
        (SELECT sum(food_bill + alcohol_bill + tip) FROM dining_load)
    FROM clean_visit_values
)
SELECT
    check_name,
    CAST(coalesce(written, 0) AS DECIMAL(28, 2)) AS source_value,
    CAST(coalesce(loaded, 0) AS DECIMAL(28, 2)) AS target_value,
    abs(source_value - target_value) < 0.01 AS passed
FROM figures
