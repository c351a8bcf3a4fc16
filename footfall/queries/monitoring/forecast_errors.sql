-- builds on: same_day_actuals
SELECT
    *,
    abs(actual_ridership - predicted_ridership) AS abs_error,
    (actual_ridership - predicted_ridership) ** 2 AS squared_error
FROM (
    SELECT
        group_key, datetime, run_id,
        CASE WHEN isfinite(predicted_ridership) THEN predicted_ridership END AS predicted_ridership,
        actual_ridership
    FROM stored_predictions JOIN same_day_actuals USING (group_key, datetime)
)
