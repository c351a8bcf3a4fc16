-- builds on: feed_readings
SELECT group_key, datetime, sum(ridership) AS actual_ridership
FROM (
    SELECT
        c_a || '_' || unit AS group_key, datetime,
        (entries - lag(entries) OVER device) + (exits - lag(exits) OVER device) AS ridership
    FROM feed_readings
    WHERE request_date = DATE '2022-05-19'
    WINDOW device AS (PARTITION BY c_a, unit, scp ORDER BY datetime, entries, exits)
)
WHERE ridership >= 0 AND ridership < 5000
GROUP BY group_key, datetime
