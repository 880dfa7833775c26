-- The groups of customers that chains of shared phones or emails connect. Each step hands a
-- contact's lowest group to all its holders.
-- Uses: build_customers
WITH RECURSIVE contacts AS (
    SELECT
        cust_id,
        unnest([
            'phone ' || nullif(regexp_replace(cust_phone, '[^0-9]', '', 'g'), ''),
            'email ' || nullif(lower(trim(cust_email, ' ')), '')
        ]) AS contact
    FROM build_customers
),
memberships (cust_id, group_id) USING KEY (cust_id) AS (
    SELECT cust_id, cust_id FROM build_customers
    UNION ALL
    SELECT cust_id, min(offered)
    FROM (
        SELECT contact, min(group_id) AS offered
        FROM memberships
        JOIN contacts USING (cust_id)
        GROUP BY contact
    )
    JOIN contacts USING (contact)
    JOIN recurring.memberships held USING (cust_id)
    WHERE offered < held.group_id
    GROUP BY cust_id
)
SELECT
    cust_id,
    group_id,
    count(*) OVER members AS group_size,
    bool_or(loyalty_member) OVER members AS any_loyalty
FROM memberships
JOIN build_customers USING (cust_id)
WINDOW members AS (PARTITION BY group_id)
