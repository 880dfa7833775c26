-- The keys in the viewing inputs that point at nothing.
WITH feeds AS (
    SELECT user_id, asset_id FROM streaming_txns UNION ALL SELECT user_id, asset_id FROM csv_txns
),
orphans (link, missing_key) AS (
    SELECT 'txn_user', user_id FROM feeds ANTI JOIN subscribers USING (user_id)
    UNION ALL
    SELECT 'txn_asset', asset_id FROM feeds ANTI JOIN assets USING (asset_id)
    UNION ALL
    SELECT 'subscriber_postal', postal_code
    FROM subscribers ANTI JOIN postal2city USING (postal_code)
    UNION ALL
    SELECT 'postal_city', CAST(city_id AS TEXT) FROM postal2city ANTI JOIN cities USING (city_id)
    UNION ALL
    SELECT 'city_country', CAST(country_id AS TEXT)
    FROM cities ANTI JOIN countries USING (country_id)
)
SELECT link, missing_key, count(*) AS child_rows FROM orphans WHERE missing_key <> '' GROUP BY ALL
