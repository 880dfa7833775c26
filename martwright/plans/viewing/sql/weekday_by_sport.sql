-- Each sport's viewing by day of the week.
-- Uses: member_weekdays
SELECT member AS sport_name, * EXCLUDE (kind, member) FROM member_weekdays WHERE kind = 'sport_name'
