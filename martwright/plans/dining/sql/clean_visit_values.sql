-- Each line's counts, codes, flags and amounts.
SELECT
    line_no,
    greatest(coalesce(try_cast(split_part(numbers[1], '.', 1) AS INT), 0), 0) AS wait_time,
    coalesce(nullif(try_cast(split_part(numbers[2], '.', 1) AS INT), 99), 1) AS party_size,
    CASE
        WHEN genders LIKE '%f%' AND genders LIKE '%m%' THEN 'mixed'
        WHEN genders LIKE '%f%' THEN 'all_female'
        WHEN genders LIKE '%m%' THEN 'all_male'
        ELSE 'unknown'
    END AS gender,
    coalesce(list_position(['Breakfast', 'Lunch', 'Dinner'], meal_type), 4) AS meal_type,
    CASE payment_method WHEN 'Mobile Payment' THEN 1 WHEN 'Credit Card' THEN 3 ELSE 2 END
        AS method_id,
    coalesce(lower(ordered_alcohol) = 'yes', false) AS ordered_alcohol,
    try_cast(numbers[3] AS DECIMAL(10, 2)) AS food_bill,
    try_cast(numbers[4] AS DECIMAL(10, 2)) AS alcohol_bill,
    try_cast(numbers[5] AS DECIMAL(10, 2)) AS tip,
    try_cast(numbers[6] AS DECIMAL(10, 2)) AS discount
FROM (
    SELECT
        *,
        list_transform(
            [wait_time, party_size, food_bill, alcohol_bill, tip_amount, discount_applied],
            lambda written: nullif(regexp_extract(written, '^ *(-?\d+(\.\d+)?) *$', 1), '')
        ) AS numbers
    FROM raw_visits
)
