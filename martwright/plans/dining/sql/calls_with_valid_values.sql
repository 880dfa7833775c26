-- The calls of either kind whose visit, order and payment values keep the rules.
SELECT kind, call_no
FROM (
    SELECT 'known' AS kind, * FROM visit_calls
    UNION ALL BY NAME
    SELECT 'new' AS kind, * FROM new_visit_calls
)
WHERE visit_date IS NOT NULL
    AND ordered_alcohol IS NOT NULL
    AND party_size >= 1
    AND coalesce(wait_time, 0) >= 0
    AND food_bill >= 0 AND alcohol_bill >= 0 AND tip >= 0
    AND discount BETWEEN 0 AND 1
    AND coalesce(gender, 'unknown') IN ('all_male', 'all_female', 'mixed', 'unknown')
    AND meal_type BETWEEN 1 AND 4
    AND method_id BETWEEN 1 AND 3
