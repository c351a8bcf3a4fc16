-- builds on: day_pairs
SELECT
    *,
    CASE WHEN ridership_mean <= quantile_cont(ridership_mean, 0.25) OVER one_day THEN 'low'
         WHEN ridership_mean <= quantile_cont(ridership_mean, 0.5) OVER one_day THEN 'mid-low'
         WHEN ridership_mean <= quantile_cont(ridership_mean, 0.75) OVER one_day THEN 'mid-high'
         ELSE 'high' END AS load_class
FROM (
    SELECT
        group_key, monitoring_date, count(*) AS n_obs, avg(abs(miss)) AS mae,
        sqrt(avg(miss ** 2)) AS rmse, avg(actual_ridership) AS ridership_mean
    FROM day_pairs
    GROUP BY group_key, monitoring_date
)
WINDOW one_day AS (PARTITION BY monitoring_date)
