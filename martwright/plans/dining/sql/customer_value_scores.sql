-- Each customer's scores for recency, frequency and spend.
-- Uses: build_customers, loaded_sales
WITH totals AS (
    SELECT
        cust_id,
        loyalty_member,
        CAST((SELECT max(visit_date) FROM loaded_sales) - max(visit_date) AS INT) AS days_since,
        count(*) AS visits,
        CAST(sum(net) AS DECIMAL(28, 4)) AS net_spent
    FROM loaded_sales
    JOIN build_customers USING (cust_id)
    GROUP BY cust_id, loyalty_member
)
SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER () AS INT)
        AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS INT) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY net_spent) - 1) // count(*) OVER () AS INT) AS spend_score
FROM totals
