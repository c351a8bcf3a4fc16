-- builds on: usable_readings
SELECT
    group_key,
    time_bucket(INTERVAL 4 HOUR, datetime) AS period_start,
    count(DISTINCT (c_a, unit, scp)) AS n_devices,
    count(DISTINCT (c_a, unit, scp, datetime)) AS n_readings
FROM usable_readings
WHERE received_at <= datetime + INTERVAL 336 HOUR
GROUP BY ALL
