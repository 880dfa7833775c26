-- Each restaurant's visits, customers, loyalty members and net spend.
-- Uses: build_restaurants, build_customers, loaded_sales
SELECT
    rest_id,
    rest_name,
    count(DISTINCT visit_id) AS total_visits,
    count(DISTINCT cust_id) AS unique_customers,
    count(DISTINCT cust_id) FILTER (loyalty_member) AS loyalty_members,
    CAST(round(sum(net), 2) AS DECIMAL(28, 2)) AS total_spent
FROM build_restaurants
LEFT JOIN loaded_sales USING (rest_id)
LEFT JOIN build_customers USING (cust_id)
GROUP BY rest_id, rest_name
