-- Each restaurant's servers ranked by tips over gross.
-- Uses: loaded_sales
WITH totals AS (
    SELECT
        rest_id, server_id,
        count(*) AS visits,
        CAST(sum(tip) AS DECIMAL(28, 2)) AS total_tips,
        CAST(sum(gross) AS DECIMAL(28, 2)) AS gross,
        quantile_cont(CAST(wait_time AS DOUBLE), 0.5) AS median_wait
    FROM loaded_sales
    WHERE server_id IS NOT NULL
    GROUP BY rest_id, server_id
),
rates AS (
    SELECT
        *,
        CAST(total_tips * 100 AS BIGINT) AS tip_cents,
        nullif(CAST(gross * 100 AS BIGINT), 0) AS gross_cents,
        CAST((tip_cents * 20000 + gross_cents) // (2 * gross_cents) * 0.0001 AS DECIMAL(28, 4))
            AS tip_rate
    FROM totals
)
SELECT
    rest_id, server_id, visits, total_tips, gross, tip_rate, median_wait,
    CASE WHEN tip_rate IS NOT NULL THEN
        CAST(rank() OVER (PARTITION BY rest_id ORDER BY tip_rate DESC NULLS LAST) AS INT)
    END AS tip_rank
FROM rates
