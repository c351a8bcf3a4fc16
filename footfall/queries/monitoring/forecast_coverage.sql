-- builds on: same_day_actuals
SELECT
    datetime::DATE AS monitoring_date,
    count(*) FILTER (predictions > 0 AND actuals > 0) AS n_matched,
    count(*) FILTER (actuals = 0) AS n_predicted_only,
    count(*) FILTER (predictions = 0) AS n_actual_only,
    count(*) FILTER (predictions > 1) AS n_repeated,
    n_matched / nullif(n_matched + n_actual_only, 0) AS coverage
FROM (
    SELECT group_key, datetime, sum(predicted) AS predictions, sum(1 - predicted) AS actuals
    FROM (
        SELECT group_key, datetime, 1 AS predicted FROM stored_predictions
        UNION ALL
        SELECT group_key, datetime, 0 FROM same_day_actuals
    )
    WHERE group_key IS NOT NULL AND datetime IS NOT NULL
    GROUP BY group_key, datetime
)
GROUP BY monitoring_date
