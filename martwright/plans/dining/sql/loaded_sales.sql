-- The loaded visits with their year and amounts.
-- Uses: dining_load
SELECT
    *,
    CAST(year(visit_date) AS INT) AS year,
    food_bill + alcohol_bill AS gross,
    CAST(food_bill + alcohol_bill AS DECIMAL(20, 2)) * (1 - discount) AS net
FROM dining_load
