-- Each distinct set of employee details, typed, with a server_id if it is valid.
-- Uses: clean_visit_dates
WITH records AS (
    SELECT min(line_no) AS line_no, count(*) AS line_count
    FROM raw_visits
    WHERE server_name NOT IN ('', 'N/A')
    GROUP BY
        coalesce(server_emp_id, ''), server_name, coalesce(server_birth_date, ''),
        coalesce(start_date_hired, ''), coalesce(end_date_hired, ''), coalesce(hourly_rate, ''),
        coalesce(server_tin, '')
),
typed AS (
    SELECT
        line_no AS first_line_no, line_count, server_emp_id, server_name,
        nullif(nullif(server_tin, ''), 'N/A') AS tin,
        birth_date, work_start, work_end,
        try_cast(regexp_extract(hourly_rate, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)) AS rate
    FROM records
    JOIN raw_visits USING (line_no)
    JOIN clean_visit_dates USING (line_no)
),
checked AS (
    SELECT
        *,
        (
            rate BETWEEN 0 AND 999.99 AND coalesce(work_end, work_start) >= work_start
            AND length(server_name) <= 100 AND length(coalesce(tin, '')) <= 11
        ) IS TRUE AS is_valid
    FROM typed
)
SELECT
    *,
    if(is_valid, row_number() OVER (PARTITION BY is_valid ORDER BY first_line_no), NULL)
        AS server_id
FROM checked
