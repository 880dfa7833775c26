-- The nearest master name within two edits of each unmatched restaurant. DuckDB measures edits in
-- bytes, so each pair of names is first rewritten with one ASCII character per code point.
-- Uses: build_restaurants
WITH missed AS (
    SELECT rest_name, regexp_extract_all(trim(lower(rest_name), E' \t\r\n'), '(?s).') AS a
    FROM build_restaurants
    WHERE match_tier = 0
),
master AS (
    SELECT *, regexp_extract_all(trim(lower(rname), E' \t\r\n'), '(?s).') AS b FROM restaurants
),
pairs AS (
    SELECT *, list_distinct(a || b) AS alphabet FROM missed JOIN master ON abs(len(a) - len(b)) <= 2
),
distances AS (
    SELECT
        rest_name, row_no, rname,
        levenshtein(
            array_to_string(list_transform(a, lambda c: chr(list_position(alphabet, c))), ''),
            array_to_string(list_transform(b, lambda c: chr(list_position(alphabet, c))), '')
        ) AS edits
    FROM pairs
)
SELECT
    rest_name, row_no AS master_row_no, rname AS master_name, CAST(edits AS INT) AS edit_distance
FROM missed
LEFT JOIN (FROM distances WHERE edits <= 2) USING (rest_name)
QUALIFY row_number() OVER (PARTITION BY rest_name ORDER BY edits, row_no) = 1
