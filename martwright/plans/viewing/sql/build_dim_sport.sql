-- The catalogue's distinct sports, keyed in the order of their names.
SELECT row_number() OVER (ORDER BY sport) AS sport_pk, sport AS sport_name
FROM assets
WHERE sport IS NOT NULL
GROUP BY sport
