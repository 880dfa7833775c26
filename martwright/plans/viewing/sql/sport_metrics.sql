-- Each sport's streams and hours, in total and per fact row.
-- Uses: member_metrics
SELECT member AS sport_name, * EXCLUDE (kind, member) FROM member_metrics WHERE kind = 'sport_name'
