-- builds on: day_pairs
SELECT
    monitoring_date, count(*) AS n_obs, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
    avg(actual_ridership) AS mean_ridership
FROM day_pairs
GROUP BY monitoring_date
