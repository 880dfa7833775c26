-- The ten sports and the ten countries whose strongest weekday has most hours.
-- Uses: member_weekdays
SELECT
    *,
    CAST(row_number() OVER (
        PARTITION BY kind ORDER BY total_streaming_hours DESC, peak_day, member
    ) AS INT) AS peak_rank
FROM (
    SELECT DISTINCT ON (kind, member) kind, member, day_of_week AS peak_day, total_streaming_hours
    FROM member_weekdays
    ORDER BY total_streaming_hours DESC, day_of_week
)
QUALIFY peak_rank <= 10
