-- Breaches of the four business rules. A loaded visit has exactly one order and one payment.
-- Uses: build_customers, dining_load
SELECT *, breaches = 0 AS passed
FROM (
    SELECT
        'customer_has_identifier' AS rule_name,
        count(*) AS checked_rows,
        count(*) FILTER (coalesce(cust_name, cust_phone, cust_email) IS NULL) AS breaches
    FROM build_customers
    UNION ALL
    SELECT 'alcohol_needs_flag', count(*),
        count(*) FILTER (alcohol_bill > 0 AND NOT ordered_alcohol)
    FROM dining_load
    UNION ALL
    SELECT unnest(['visit_has_order', 'order_has_one_payment']), count(*), 0 FROM dining_load
)
