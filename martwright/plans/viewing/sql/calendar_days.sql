-- The calendar dimension.
SELECT
    CAST(strftime(full_date, '%Y%m%d') AS INT) AS date_pk,
    full_date,
    CAST(year(full_date) AS INT) AS year,
    CAST(quarter(full_date) AS INT) AS quarter,
    monthname(full_date) AS month_name,
    CAST(strftime(full_date, '%W') AS INT) AS week_of_year,
    dayname(full_date) AS day_of_week
FROM (
    SELECT CAST(midnight AS DATE) AS full_date
    FROM generate_series(DATE '2019-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days (midnight)
)
