-- The visits dated outside their server's time of employment.
-- Uses: build_servers, dining_load
SELECT
    visit_id,
    server_id,
    visit_date,
    if(visit_date < work_start, 'before_start', 'after_end') AS problem,
    CAST(if(visit_date < work_start, work_start - visit_date, visit_date - work_end) AS INT)
        AS days_outside
FROM dining_load
JOIN build_servers USING (server_id)
WHERE visit_date < work_start OR visit_date > work_end
