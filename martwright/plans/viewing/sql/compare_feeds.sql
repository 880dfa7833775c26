-- The transactions that both feeds hold, and where their first copies disagree.
-- Uses: transaction_copies
WITH firsts AS (
    FROM transaction_copies
    QUALIFY source_position = min(source_position) OVER (
        PARTITION BY source_system, transaction_id, asset_id, streaming_date
    )
)
SELECT
    a.source_position AS row_no,
    b.source_position AS line_no,
    a.transaction_id, a.asset_id, a.streaming_date,
    a.user_id IS DISTINCT FROM b.user_id AS user_differs,
    a.minutes_streamed IS DISTINCT FROM b.minutes_streamed AS minutes_differ,
    a.device_type IS DISTINCT FROM b.device_type AS device_differs,
    CAST(b.minutes_streamed AS BIGINT) - a.minutes_streamed AS minutes_gap
FROM firsts a
JOIN firsts b
    ON a.transaction_id IS NOT DISTINCT FROM b.transaction_id
    AND a.asset_id IS NOT DISTINCT FROM b.asset_id
    AND a.streaming_date IS NOT DISTINCT FROM b.streaming_date
WHERE a.source_system = 'sqlite' AND b.source_system = 'csv'
