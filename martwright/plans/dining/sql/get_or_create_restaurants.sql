-- Each new-visit call's restaurant.
-- Uses: build_restaurants
WITH calls AS (SELECT *, lower(strip_accents(rest_name)) AS folded FROM new_visit_calls),
loaded AS (
    SELECT rest_id, rest_name, lower(strip_accents(rest_name)) AS folded FROM build_restaurants
),
created AS (
    SELECT
        (SELECT count(*) FROM loaded) + row_number() OVER (ORDER BY min(call_no)) AS rest_id,
        arg_min(rest_name, call_no) AS rest_name,
        folded,
        min(call_no) AS creator
    FROM calls ANTI JOIN loaded USING (folded)
    WHERE length(rest_name) <= 100 AND length(city) <= 50 AND length(state) <= 2
        AND has_service IS NOT NULL
    GROUP BY folded
)
SELECT
    call_no,
    CASE WHEN count(rest_id) = 0 THEN 'failed' WHEN min(creator) = call_no THEN 'created'
        ELSE 'found' END AS action,
    min(rest_id) AS rest_id,
    arg_min(known.rest_name, known.rest_id) AS stored_name
FROM calls
LEFT JOIN (FROM loaded UNION ALL BY NAME FROM created) known
    ON known.folded = calls.folded AND coalesce(creator, call_no) <= call_no
GROUP BY call_no
