-- What becomes of every row of both feeds.
-- Uses: stage_transactions
WITH feeds (source_system, rows_read, no_user) AS (
    SELECT 'sqlite', count(*), count(*) - count(user_id) FROM streaming_txns
    UNION ALL
    SELECT 'csv', count(*), 0 FROM csv_txns
),
staged AS (
    SELECT *, year(streaming_date) BETWEEN 2019 AND 2025 AS is_inside FROM stage_transactions
)
SELECT
    source_system,
    rows_read,
    no_user,
    rows_read - no_user - count(source_position) AS duplicates,
    count(source_position) - count(streaming_date) AS undated,
    count(*) FILTER (NOT is_inside) AS outside_calendar,
    count(*) FILTER (is_inside) AS loaded,
    CAST(60 * coalesce(sum(minutes_streamed) FILTER (is_inside), 0) AS BIGINT) AS loaded_seconds
FROM feeds
LEFT JOIN staged USING (source_system)
GROUP BY source_system, rows_read, no_user
