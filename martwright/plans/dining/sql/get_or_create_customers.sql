-- The customer of each call that got past its restaurant and server.
-- Uses: build_customers, get_or_create_servers
WITH everyone AS (
    SELECT
        *,
        list_transform(
            [cust_name, cust_phone, cust_email],
            lambda detail: coalesce('=' || lower(strip_accents(detail)), 'none')
        ) AS folded,
        if(cust_phone IS NULL OR cust_email IS NULL, folded, folded[2:3]) AS claim
    FROM (
        SELECT call_no, cust_name, cust_phone, cust_email, loyalty_member
        FROM new_visit_calls
        JOIN get_or_create_servers USING (call_no)
        WHERE action <> 'failed'
        UNION ALL BY NAME
        FROM build_customers
    )
),
calls AS (
    SELECT *, coalesce(cust_name, cust_phone, cust_email) IS NULL AS is_anonymous
    FROM everyone
    WHERE call_no IS NOT NULL
),
loaded AS (SELECT cust_id, folded, claim, loyalty_member FROM everyone WHERE call_no IS NULL),
created AS (
    SELECT
        (SELECT count(*) FROM loaded) + row_number() OVER (ORDER BY min(call_no)) AS cust_id,
        arg_min(folded, call_no) AS folded,
        arg_min(loyalty_member, call_no) AS loyalty_member,
        min(call_no) AS creator
    FROM calls ANTI JOIN loaded USING (claim)
    WHERE NOT is_anonymous AND loyalty_member IS NOT NULL
        AND (length(cust_name) > 100 OR length(cust_email) > 100 OR length(cust_phone) > 20)
            IS NOT TRUE
    GROUP BY claim
)
SELECT
    call_no,
    CASE WHEN is_anonymous THEN 'none' WHEN count(known.cust_id) = 0 THEN 'failed'
        WHEN min(creator) = call_no THEN 'created' ELSE 'found' END AS action,
    min(known.cust_id) AS cust_id,
    arg_min(known.loyalty_member, known.cust_id) AS stored_loyalty
FROM calls
LEFT JOIN (FROM loaded UNION ALL BY NAME FROM created) known
    ON known.folded = calls.folded AND coalesce(creator, call_no) <= call_no
GROUP BY call_no, is_anonymous
