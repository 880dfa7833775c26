-- The best copy of each transaction.
-- Uses: transaction_copies
FROM transaction_copies
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, asset_id, streaming_date
    ORDER BY source_system DESC, source_position
) = 1
