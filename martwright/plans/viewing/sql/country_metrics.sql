-- Each country's streams and hours, in total and per fact row.
-- Uses: member_metrics
SELECT member AS country_name, * EXCLUDE (kind, member)
FROM member_metrics
WHERE kind = 'country_name'
