-- Each fault that keeps a line out of the warehouse.
-- Uses: clean_visit_dates, clean_visit_values
SELECT line_no, test[1] AS column_name, test[2] AS raw_value
FROM (
    SELECT
        line_no,
        unnest([
            ('restaurant', r.restaurant, length(r.restaurant) BETWEEN 1 AND 100),
            ('visit_date', r.visit_date, d.visit_date IS NOT NULL),
            ('party_size', r.party_size, v.party_size >= 1),
            ('food_bill', r.food_bill, v.food_bill >= 0),
            ('alcohol_bill', r.alcohol_bill, v.alcohol_bill >= 0),
            ('tip_amount', r.tip_amount, v.tip >= 0),
            ('discount_applied', r.discount_applied, v.discount BETWEEN 0 AND 1)
        ]) AS test
    FROM raw_visits r
    JOIN clean_visit_dates d USING (line_no)
    JOIN clean_visit_values v USING (line_no)
)
WHERE test[3] IS NOT TRUE
