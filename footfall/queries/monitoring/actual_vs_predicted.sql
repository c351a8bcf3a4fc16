-- builds on: forecast_errors
SELECT
    group_key,
    row_number() OVER (PARTITION BY group_key ORDER BY datetime) - 1 AS position,
    datetime,
    actual_ridership AS y_true,
    predicted_ridership AS y_pred
FROM (
    SELECT DISTINCT ON (group_key, datetime) *
    FROM forecast_errors
    WHERE predicted_ridership IS NOT NULL
    ORDER BY run_id DESC, predicted_ridership DESC
)
QUALIFY dense_rank() OVER (ORDER BY group_key) <= 5
