-- builds on: build_train_features
SELECT
    datetime::DATE AS forecast_date,
    predictor,
    count(*) AS n_obs,
    avg(abs(ridership_4h - predicted)) AS mae,
    sqrt(avg((ridership_4h - predicted) ** 2)) AS rmse
FROM (
    SELECT
        datetime,
        ridership_4h,
        unnest(['last_week', 'last_day', 'rolling_mean']) AS predictor,
        unnest([entries_4h_last_week, entries_4h_last_day, rolling_mean_prev_day]) AS predicted
    FROM build_train_features
)
WHERE predicted IS NOT NULL
GROUP BY ALL
