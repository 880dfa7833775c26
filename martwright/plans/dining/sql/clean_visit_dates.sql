-- Each line's four dates and time of day.
SELECT
    line_no,
    days[1] AS visit_date,
    CASE
        WHEN try_cast(clock.h AS INT) <= 23 AND clock.m <= '59' AND clock.s <= '59'
        THEN lpad(clock.h, 2, '0') || ':' || clock.m || ':' || lpad(clock.s, 2, '0')
    END AS visit_time,
    days[2] AS birth_date,
    days[3] AS work_start,
    days[4] AS work_end
FROM (
    SELECT
        line_no,
        regexp_extract(visit_time, '^(\d\d?):(\d\d)(?::(\d\d))?$', ['h', 'm', 's']) AS clock,
        list_transform(
            [visit_date, server_birth_date, start_date_hired, end_date_hired],
            lambda written: CASE
                WHEN contains(written, '/') THEN [
                    regexp_extract(written, '^(\d\d?)/(\d\d?)/(\d{4})(?:\D|$)', ['m', 'd', 'y']),
                    regexp_extract(written, '^(\d\d?)/(\d\d?)/(\d{4})(?:\D|$)', ['d', 'm', 'y'])
                ]
                ELSE [regexp_extract(written, '^(\d{4})-(\d\d?)-(\d\d?)(?:\D|$)', ['y', 'm', 'd'])]
            END
        ) AS readings,
        list_transform(
            readings,
            lambda options: list_any_value(list_transform(
                options,
                lambda p: try_cast(nullif(p.y, '0000') || '-' || p.m || '-' || p.d AS DATE)
            ))
        ) AS days
    FROM raw_visits
)
