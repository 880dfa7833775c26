-- Each employee's latest name, and the first server who bears it.
-- Uses: server_records
SELECT
    server_emp_id,
    server_name,
    (SELECT min(server_id) FROM server_records s WHERE s.server_name = e.server_name) AS server_id,
    record_count
FROM (
    SELECT server_emp_id, arg_max(server_name, server_id) AS server_name, count(*) AS record_count
    FROM server_records
    WHERE is_valid AND server_emp_id <> ''
    GROUP BY server_emp_id
) e
