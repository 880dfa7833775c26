-- Each sport's growth over the year before, and its share of the year.
-- Uses: named_facts
WITH yearly AS (
    SELECT
        sport_name, year, CAST(sum(events) AS BIGINT) AS events, CAST(sum(secs) AS BIGINT) AS secs
    FROM named_facts
    WHERE sport_name IS NOT NULL
    GROUP BY sport_name, year
)
SELECT
    this.sport_name,
    this.year,
    this.events AS total_events,
    this.secs AS total_seconds,
    if(past.events > 0, (this.events - past.events) / past.events, NULL) AS events_growth,
    if(past.secs > 0, (this.secs - past.secs) / past.secs, NULL) AS seconds_growth,
    this.events / sum(this.events) OVER (PARTITION BY this.year) AS events_share
FROM yearly this
LEFT JOIN yearly past ON past.sport_name = this.sport_name AND past.year = this.year - 1
