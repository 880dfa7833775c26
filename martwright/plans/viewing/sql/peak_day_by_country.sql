-- The ten countries whose strongest weekday has most hours.
-- Uses: member_peak_days
SELECT member AS country_name, * EXCLUDE (kind, member)
FROM member_peak_days
WHERE kind = 'country_name'
