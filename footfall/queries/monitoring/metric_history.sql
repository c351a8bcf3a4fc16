-- builds on: forecast_errors
SELECT *, lag(mae) OVER (ORDER BY monitoring_date) AS previous_mae
FROM (
    SELECT
        datetime::DATE AS monitoring_date, count(*) AS n_obs, avg(abs_error) AS mae,
        sqrt(avg(squared_error)) AS rmse, avg(actual_ridership) AS mean_ridership
    FROM forecast_errors
    GROUP BY ALL
)
