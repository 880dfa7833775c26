-- Each visit call's verdict, new ids and net amount.
-- Uses: dining_load, check_call_references, calls_with_valid_values
WITH accepted_calls AS (
    SELECT
        call_no,
        (SELECT count(*) FROM dining_load) + row_number() OVER (ORDER BY call_no) AS id,
        CAST(food_bill + alcohol_bill AS DECIMAL(20, 2)) * (1 - discount) AS net
    FROM visit_calls
    WHERE rest_id IS NOT NULL
        AND call_no IN (SELECT call_no FROM calls_with_valid_values WHERE kind = 'known')
        AND call_no NOT IN (SELECT call_no FROM check_call_references)
)
SELECT
    call_no, id IS NOT NULL AS accepted, id AS visit_id, id AS order_id, id AS pay_id,
    CAST(net AS DECIMAL(18, 4)) AS net_amount
FROM visit_calls
LEFT JOIN accepted_calls USING (call_no)
