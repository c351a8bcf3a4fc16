-- builds on: forecast_errors
SELECT
    group_key,
    count(*) FILTER (days_back BETWEEN 7 AND 13) AS n_earlier,
    count(*) FILTER (days_back < 7) AS n_recent,
    avg(abs_error) FILTER (days_back BETWEEN 7 AND 13) AS earlier_mae,
    avg(abs_error) FILTER (days_back < 7) AS recent_mae,
    recent_mae > earlier_mae * 1.5 AS degraded
FROM (
    SELECT *, max(datetime::DATE) OVER () - datetime::DATE AS days_back
    FROM forecast_errors
    WHERE predicted_ridership IS NOT NULL
)
GROUP BY group_key
HAVING n_earlier > 0 AND n_recent > 0
