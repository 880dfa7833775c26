-- Every figure of the three sections of the revenue report.
-- Uses: restaurant_scorecard, recent_sales, state_revenue_trend
SELECT section, item, measure, CAST(amount AS DECIMAL(28, 4)) AS figure
FROM (
    SELECT
        'scorecard' AS section,
        rest_name AS item,
        unnest(['total_visits', 'unique_customers', 'loyalty_members', 'total_spent']) AS measure,
        unnest([total_visits, unique_customers, loyalty_members, total_spent]) AS amount
    FROM restaurant_scorecard
    UNION ALL
    SELECT
        'recent',
        rest_name,
        unnest(['total_revenue', 'avg_per_party', 'avg_party_size']),
        unnest([total_revenue, avg_per_party, avg_party_size])
    FROM recent_sales
    UNION ALL
    SELECT 'trend', CAST(year AS TEXT), 'total_revenue', total_revenue FROM state_revenue_trend
)
