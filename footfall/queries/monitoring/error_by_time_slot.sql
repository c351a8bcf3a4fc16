-- builds on: forecast_errors
SELECT
    (isodow(datetime) - 1)::INTEGER AS day_of_week,
    hour(datetime)::INTEGER AS hour,
    count(*) AS n_obs,
    avg(abs_error) AS mae,
    sqrt(avg(squared_error)) AS rmse,
    avg(actual_ridership) AS mean_actual,
    avg(predicted_ridership) AS mean_predicted
FROM forecast_errors
WHERE predicted_ridership IS NOT NULL
GROUP BY ALL
