-- Each employee's hourly rate as dated versions.
-- Uses: clean_visit_dates
WITH daily AS (
    SELECT server_emp_id, day, arg_max(rate, line_no) AS rate
    FROM (
        SELECT
            line_no, server_emp_id, d.visit_date AS day,
            try_cast(regexp_extract(hourly_rate, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2))
                AS rate
        FROM raw_visits
        JOIN clean_visit_dates d USING (line_no)
    )
    WHERE server_emp_id <> '' AND day IS NOT NULL AND rate BETWEEN 0 AND 999.99
    GROUP BY server_emp_id, day
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY server_emp_id ORDER BY day)
            - row_number() OVER (PARTITION BY server_emp_id, rate ORDER BY day) AS run
    FROM daily
)
SELECT
    server_emp_id,
    CAST(row_number() OVER versions AS INT) AS version_no,
    CAST(rate AS DECIMAL(5, 2)) AS hourly_rate,
    min(day) AS valid_from,
    lead(min(day)) OVER versions AS valid_to
FROM runs
GROUP BY server_emp_id, rate, run
WINDOW versions AS (PARTITION BY server_emp_id ORDER BY min(day))
