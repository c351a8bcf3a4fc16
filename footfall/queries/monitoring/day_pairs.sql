-- builds on: daily_actuals
-- The monitored day's predictions beside their actuals.
SELECT
    datetime::DATE AS monitoring_date,
    group_key,
    actual_ridership,
    CASE WHEN isfinite(predicted_ridership) THEN actual_ridership - predicted_ridership END AS miss
FROM stored_predictions JOIN daily_actuals USING (group_key, datetime)
WHERE datetime::DATE = DATE '2022-05-19'
