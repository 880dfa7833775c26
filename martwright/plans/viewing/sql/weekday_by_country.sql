-- Each country's viewing by day of the week.
-- Uses: member_weekdays
SELECT member AS country_name, * EXCLUDE (kind, member)
FROM member_weekdays
WHERE kind = 'country_name'
