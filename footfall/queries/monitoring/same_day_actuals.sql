-- builds on: clean_readings
-- The series of each calendar day's readings alone.
SELECT group_key, datetime, sum(ridership) AS actual_ridership
FROM (
    SELECT
        group_key, datetime,
        (entries - lag(entries) OVER device) + (exits - lag(exits) OVER device) AS ridership
    FROM clean_readings
    WINDOW device AS (
        PARTITION BY datetime::DATE, c_a, unit, scp ORDER BY datetime, entries, exits
    )
)
WHERE ridership >= 0 AND ridership < 5000
GROUP BY group_key, datetime
