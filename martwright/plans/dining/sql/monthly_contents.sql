-- The loaded rows, ids and amounts per month of visits.
-- Uses: dining_load
SELECT
    CAST(date_trunc('month', visit_date) AS DATE) AS month_start,
    count(visit_id) AS visit_rows,
    count(order_id) AS order_rows,
    count(pay_id) AS payment_rows,
    min(visit_id) AS first_visit_id,
    max(visit_id) AS last_visit_id,
    CAST(sum(food_bill) AS DECIMAL(28, 2)) AS food_total,
    CAST(sum(alcohol_bill) AS DECIMAL(28, 2)) AS alcohol_total,
    CAST(sum(tip) AS DECIMAL(28, 2)) AS tip_total
FROM dining_load
GROUP BY month_start
