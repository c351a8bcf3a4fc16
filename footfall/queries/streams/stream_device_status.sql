-- builds on: clean_readings
SELECT
    c_a, unit, scp, datetime AS last_seen, entries, exits,
    count(*) OVER device AS n_readings,
    datetime < max(datetime) OVER () - INTERVAL 24 HOUR AS silent
FROM clean_readings
WINDOW device AS (PARTITION BY c_a, unit, scp)
QUALIFY row_number() OVER (device ORDER BY datetime DESC, entries DESC, exits DESC) = 1
