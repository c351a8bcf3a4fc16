-- builds on: forecast_errors
SELECT
    monitoring_date,
    (row_number() OVER (PARTITION BY monitoring_date ORDER BY mae DESC, group_key))::INTEGER
        AS error_rank,
    group_key,
    mae,
    summed / nullif(sum(summed) OVER (PARTITION BY monitoring_date), 0) AS error_share
FROM (
    SELECT
        datetime::DATE AS monitoring_date, group_key, avg(abs_error) AS mae,
        sum(abs_error) AS summed
    FROM forecast_errors
    WHERE predicted_ridership IS NOT NULL
    GROUP BY ALL
)
QUALIFY error_rank <= 10
