-- What becomes of each CSV line when it is appended to the staged operational feed.
-- Uses: transaction_copies, stage_transactions
SELECT
    line.source_position AS line_no,
    CASE
        WHEN kept.source_system = 'sqlite' THEN 'in_target'
        WHEN kept.source_position < line.source_position THEN 'repeated'
        ELSE 'inserted'
    END AS outcome,
    kept.source_position AS kept_position
FROM transaction_copies line
JOIN stage_transactions kept
    ON line.transaction_id IS NOT DISTINCT FROM kept.transaction_id
    AND line.asset_id IS NOT DISTINCT FROM kept.asset_id
    AND line.streaming_date IS NOT DISTINCT FROM kept.streaming_date
WHERE line.source_system = 'csv'
