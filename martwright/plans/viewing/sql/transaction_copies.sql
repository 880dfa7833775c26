-- The typed rows of both feeds, duplicates included.
SELECT
    transaction_id, asset_id, streaming_date, user_id, minutes_streamed, device_type,
    'sqlite' AS source_system, row_no AS source_position
FROM streaming_txns
WHERE user_id IS NOT NULL
UNION ALL
SELECT
    nullif(transaction_id, ''),
    nullif(asset_id, ''),
    CASE WHEN streaming_date NOT LIKE '0000%' THEN
        try_cast(regexp_extract(streaming_date, '^(\d{4}-\d\d?-\d\d?)(?:\D|$)', 1) AS DATE)
    END,
    nullif(user_id, ''),
    try_cast(regexp_extract(minutes_streamed, '^ *(-?\d+)(\.\d+)? *$', 1) AS INT),
    nullif(device_type, ''),
    'csv',
    line_no
FROM csv_txns
