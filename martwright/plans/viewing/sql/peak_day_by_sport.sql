-- The ten sports whose strongest weekday has most hours.
-- Uses: member_peak_days
SELECT member AS sport_name, * EXCLUDE (kind, member)
FROM member_peak_days
WHERE kind = 'sport_name'
