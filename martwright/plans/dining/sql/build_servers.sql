-- The valid server records.
-- Uses: server_records
SELECT
    server_id, first_line_no, server_name, tin, birth_date, work_start, work_end,
    CAST(rate AS DECIMAL(5, 2)) AS hourly_rate
FROM server_records
WHERE is_valid
