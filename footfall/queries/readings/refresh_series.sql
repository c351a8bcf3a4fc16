-- builds on: usable_readings, ridership_series
SELECT
    group_key,
    datetime,
    CASE WHEN old_ridership IS NULL THEN 'insert'
         WHEN ridership_4h IS NULL THEN 'delete'
         ELSE 'update' END AS change,
    old_ridership,
    ridership_4h AS new_ridership
FROM (
    SELECT group_key, datetime, sum(ridership) AS old_ridership
    FROM (
        SELECT
            group_key, datetime,
            (entries - lag(entries) OVER device) + (exits - lag(exits) OVER device) AS ridership
        FROM usable_readings
        WHERE received_at < TIMESTAMP '2022-05-02'
        WINDOW device AS (PARTITION BY c_a, unit, scp ORDER BY datetime, entries, exits)
    )
    WHERE ridership >= 0 AND ridership < 5000
    GROUP BY group_key, datetime
)
FULL JOIN ridership_series USING (group_key, datetime)
WHERE old_ridership IS DISTINCT FROM ridership_4h
