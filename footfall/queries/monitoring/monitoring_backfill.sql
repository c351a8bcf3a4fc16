-- builds on: forecast_errors
SELECT
    *,
    CASE WHEN ridership_mean <= quantile_cont(ridership_mean, 0.25) OVER one_day THEN 'low'
         WHEN ridership_mean <= quantile_cont(ridership_mean, 0.5) OVER one_day THEN 'mid-low'
         WHEN ridership_mean <= quantile_cont(ridership_mean, 0.75) OVER one_day THEN 'mid-high'
         ELSE 'high' END AS load_class
FROM (
    SELECT
        datetime::DATE AS monitoring_date, group_key, count(*) AS n_obs, avg(abs_error) AS mae,
        sqrt(avg(squared_error)) AS rmse, avg(actual_ridership) AS ridership_mean
    FROM forecast_errors
    GROUP BY ALL
)
WINDOW one_day AS (PARTITION BY monitoring_date)
