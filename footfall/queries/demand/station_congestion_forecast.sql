-- builds on: clean_readings, ridership_series, stream_latest_predictions
WITH gates AS (
    SELECT
        group_key,
        min(unit) AS station,
        count(DISTINCT (c_a, unit, scp)) AS gates,
        count(*) OVER (PARTITION BY min(unit)) AS station_groups
    FROM clean_readings
    WHERE (SELECT max(datetime)::DATE FROM ridership_series) - datetime::DATE BETWEEN 0 AND 13
    GROUP BY group_key
), forecasts AS (
    SELECT
        group_key,
        time_bucket(INTERVAL 4 HOUR, datetime - INTERVAL 1 MICROSECOND) + INTERVAL 4 HOUR
            AS period_end,
        avg(predicted_ridership) AS forecast
    FROM stream_latest_predictions
    WHERE datetime::DATE > (SELECT max(datetime)::DATE FROM ridership_series)
    GROUP BY ALL
)
SELECT
    station AS unit,
    period_end,
    sum(forecast) AS predicted_ridership,
    count(*) AS n_groups,
    sum(gates)::BIGINT AS n_gates,
    sum(forecast) / sum(gates) AS load_per_gate,
    max(station_groups) - count(*) AS n_missing_groups
FROM forecasts JOIN gates USING (group_key)
GROUP BY ALL
