-- The server of each call that has a restaurant.
-- Uses: build_servers, get_or_create_restaurants
WITH calls AS (
    SELECT c.*, rest_id, nullif(lower(strip_accents(server_name)), 'n/a') AS folded
    FROM new_visit_calls c
    JOIN get_or_create_restaurants USING (call_no)
    WHERE action <> 'failed'
),
loaded AS (SELECT server_id, lower(strip_accents(server_name)) AS folded FROM build_servers),
created AS (
    SELECT
        (SELECT count(*) FROM loaded) + row_number() OVER (ORDER BY min(call_no)) AS server_id,
        folded,
        min(call_no) AS creator
    FROM calls ANTI JOIN loaded USING (folded)
    WHERE folded IS NOT NULL AND hourly_rate >= 0 AND coalesce(work_end, work_start) >= work_start
        AND length(server_name) <= 100 AND length(coalesce(server_tin, '')) <= 11
    GROUP BY folded
)
SELECT
    call_no,
    CASE WHEN calls.folded IS NULL THEN 'none' WHEN count(server_id) = 0 THEN 'failed'
        WHEN min(creator) = call_no THEN 'created' ELSE 'found' END AS action,
    min(server_id) AS server_id,
    if(min(creator) = call_no, rest_id, NULL) AS linked_rest_id
FROM calls
LEFT JOIN (FROM loaded UNION ALL BY NAME FROM created) known
    ON known.folded = calls.folded AND coalesce(creator, call_no) <= call_no
GROUP BY call_no, calls.folded, rest_id
