-- How nearly each extract column determines each other one.
-- Uses: extract_cells
WITH names AS (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (line_no) FROM raw_visits)),
cells AS (
    SELECT line_no, column_name, nullif(nullif(written, ''), 'N/A') AS written FROM extract_cells
),
joint AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.written, count(*) AS n
    FROM cells a
    JOIN cells b USING (line_no)
    WHERE a.written IS NOT NULL
    GROUP BY a.column_name, b.column_name, a.written, b.written
),
per_value AS (
    SELECT determinant, dependent, sum(n) AS checked, sum(n) - max(n) AS violating
    FROM joint
    GROUP BY determinant, dependent, written
)
SELECT
    determinant,
    dependent,
    CAST(coalesce(sum(checked), 0) AS BIGINT) AS checked_lines,
    CAST(coalesce(sum(violating), 0) AS BIGINT) AS violating_lines,
    violating_lines = 0 AS holds
FROM names a (determinant)
JOIN names b (dependent) ON determinant <> dependent
LEFT JOIN per_value USING (determinant, dependent)
GROUP BY determinant, dependent
