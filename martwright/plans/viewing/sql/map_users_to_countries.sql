-- Each subscriber's lowest country.
SELECT user_id, min(c.country_id) AS country_id, count(DISTINCT c.country_id) AS candidate_count
FROM subscribers
JOIN postal2city USING (postal_code)
JOIN cities c USING (city_id)
WHERE user_id IS NOT NULL AND c.country_id IS NOT NULL
GROUP BY user_id
