-- Each restaurant's and customer's survivor among those spelt alike, and what the survivor has.
-- Uses: build_restaurants, build_customers, build_restaurant_servers, dining_load
WITH entities AS (
    SELECT 'restaurant' AS entity, rest_id AS old_id, [rest_name] AS texts, NULL AS is_member,
        (SELECT count(*) FROM dining_load v WHERE v.rest_id = r.rest_id) AS visits_before
    FROM build_restaurants r
    UNION ALL
    SELECT 'customer', cust_id, [cust_name, cust_phone, cust_email], loyalty_member,
        (SELECT count(*) FROM dining_load v WHERE v.cust_id = c.cust_id)
    FROM build_customers c
),
merged AS (
    SELECT
        entity, old_id, min(old_id) OVER alike AS kept_id, visits_before,
        CAST(sum(visits_before) OVER alike AS BIGINT) AS visits_after,
        bool_or(is_member) OVER alike AS loyalty_member
    FROM (SELECT *, [lower(strip_accents(trim(t, ' '))) FOR t IN texts] AS folded FROM entities)
    WINDOW alike AS (PARTITION BY entity, folded)
),
links AS (
    SELECT entity, kept_id, count(DISTINCT server_id) AS server_links
    FROM merged LEFT JOIN build_restaurant_servers ON rest_id = old_id
    WHERE entity = 'restaurant'
    GROUP BY entity, kept_id
)
SELECT entity, old_id, kept_id, visits_before, visits_after, server_links, loyalty_member
FROM merged LEFT JOIN links USING (entity, kept_id)
