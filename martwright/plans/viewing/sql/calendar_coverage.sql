-- Each day of the calendar with its number of staged transactions.
-- Uses: calendar_days, stage_transactions
SELECT calendar_days.*, count(source_position) AS staged_count
FROM calendar_days
LEFT JOIN stage_transactions ON streaming_date = full_date
GROUP BY ALL
