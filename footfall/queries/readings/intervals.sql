-- builds on: clean_readings
-- Every clean reading against its device's previous one.
SELECT
    *,
    row_number() OVER device AS position,
    lag(datetime) OVER device AS began,
    entries - lag(entries) OVER device AS entries_diff,
    exits - lag(exits) OVER device AS exits_diff,
    entries_diff + exits_diff AS ridership,
    CASE WHEN began IS NULL THEN 'first'
         WHEN ridership < 0 THEN 'negative'
         WHEN ridership >= 5000 THEN 'spike'
         ELSE 'kept' END AS status
FROM clean_readings
WINDOW device AS (PARTITION BY c_a, unit, scp ORDER BY datetime, entries, exits)
