-- builds on: usable_readings
-- The whole series is computed anew as of every landing day.
WITH landings AS (
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day, row_number() OVER (ORDER BY day) AS step
    FROM (SELECT DISTINCT received_at::DATE AS day FROM raw_readings)
), snapshots AS (
    SELECT day, next_day, step, group_key, datetime, round(sum(ridership), 9) AS ridership_4h
    FROM (
        SELECT
            landings.*, group_key, datetime,
            (entries - lag(entries) OVER device) + (exits - lag(exits) OVER device) AS ridership
        FROM usable_readings JOIN landings ON received_at::DATE <= day
        WINDOW device AS (PARTITION BY day, c_a, unit, scp ORDER BY datetime, entries, exits)
    )
    WHERE ridership >= 0 AND ridership < 5000
    GROUP BY ALL
)
SELECT
    group_key, datetime, min(day) AS valid_from, last(next_day ORDER BY day) AS valid_to,
    ridership_4h
FROM (
    SELECT
        *,
        step - row_number() OVER (PARTITION BY group_key, datetime, ridership_4h ORDER BY day)
            AS span
    FROM snapshots
)
GROUP BY group_key, datetime, ridership_4h, span
