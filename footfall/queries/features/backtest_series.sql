-- builds on: clean_readings
-- For each forecast day, the series of the readings of the 14 days before it alone.
SELECT as_of, group_key, datetime, sum(ridership) AS ridership_4h
FROM (
    SELECT
        as_of, group_key, datetime,
        (entries - lag(entries) OVER device) + (exits - lag(exits) OVER device) AS ridership
    FROM (SELECT *, datetime::DATE + unnest(range(1, 15))::INTEGER AS as_of FROM clean_readings)
    WHERE as_of BETWEEN DATE '2022-04-21' AND DATE '2022-05-04'
    WINDOW device AS (PARTITION BY as_of, c_a, unit, scp ORDER BY datetime, entries, exits)
)
WHERE ridership >= 0 AND ridership < 5000
GROUP BY as_of, group_key, datetime
