-- Gaps, sentinels, distinct values, width and the commonest value of each extract column.
-- Uses: extract_cells
WITH histogram AS (
    SELECT
        column_name,
        written,
        count(*) AS n,
        CASE
            WHEN written IS NULL THEN 'null'
            WHEN written = '' THEN 'empty'
            WHEN written IN ('N/A', '0000-00-00') THEN 'sentinel'
            WHEN written = '99' AND column_name = 'party_size' THEN 'sentinel'
            ELSE 'real'
        END AS kind
    FROM extract_cells
    GROUP BY column_name, written
)
SELECT
    column_name,
    CAST(sum(if(kind = 'null', n, 0)) AS BIGINT) AS null_count,
    CAST(sum(if(kind = 'empty', n, 0)) AS BIGINT) AS empty_count,
    CAST(sum(if(kind = 'sentinel', n, 0)) AS BIGINT) AS sentinel_count,
    count(*) FILTER (kind = 'real') AS distinct_count,
    CAST(max(length(written)) FILTER (kind = 'real') AS INT) AS max_length,
    first(written ORDER BY n DESC, written) FILTER (kind = 'real') AS top_value,
    max(n) FILTER (kind = 'real') AS top_count
FROM (DESCRIBE SELECT * EXCLUDE (line_no) FROM raw_visits)
LEFT JOIN histogram USING (column_name)
GROUP BY column_name
