-- The shared viewers of each two sports.
-- Uses: viewings
WITH audiences AS (
    SELECT user_id, sport_name, count(*) OVER (PARTITION BY sport_name) AS viewers
    FROM viewings
    WHERE user_id IS NOT NULL AND sport_name IS NOT NULL
    GROUP BY user_id, sport_name
)
SELECT
    a.sport_name AS sport_a,
    b.sport_name AS sport_b,
    a.viewers AS viewers_a,
    b.viewers AS viewers_b,
    count(*) AS shared_viewers,
    count(*) / (a.viewers + b.viewers - count(*)) AS overlap
FROM audiences a
JOIN audiences b ON a.user_id = b.user_id AND a.sport_name < b.sport_name
GROUP BY a.sport_name, b.sport_name, a.viewers, b.viewers
