-- Streams, hours and their means per fact row, for each sport and each country.
-- Uses: member_facts
SELECT
    kind,
    member,
    events AS total_streams,
    n AS total_fact_records,
    CAST(CAST(round(secs / 36) AS BIGINT) * 0.01 AS DECIMAL(28, 2)) AS total_streaming_hours,
    CAST(sign(secs) * ((abs(secs) * 100 + 18 * n) // (36 * n)) * 0.0001 AS DECIMAL(28, 4))
        AS avg_streaming_hours_per_record,
    CAST((events * 200 + n) // (2 * n) * 0.01 AS DECIMAL(28, 2)) AS avg_streams_per_record,
    CAST(row_number() OVER (PARTITION BY kind ORDER BY events DESC, member) AS INT) AS streams_rank
FROM (
    SELECT
        kind, member, count(*) AS n,
        CAST(sum(events) AS BIGINT) AS events, CAST(sum(secs) AS BIGINT) AS secs
    FROM member_facts
    GROUP BY kind, member
)
