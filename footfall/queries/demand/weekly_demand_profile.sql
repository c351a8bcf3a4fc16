-- builds on: ridership_series
SELECT
    group_key,
    (isodow(datetime) - 1)::INTEGER AS day_of_week,
    hour(datetime)::INTEGER AS hour,
    count(*) AS n_obs,
    avg(ridership_4h) AS mean_ridership,
    median(ridership_4h) AS median_ridership,
    max(ridership_4h) AS max_ridership
FROM ridership_series
GROUP BY ALL
