-- builds on: stream_latest_predictions, same_day_actuals
WITH scored AS (
    SELECT *, datetime::DATE AS day, abs(actual_ridership - predicted_ridership) AS error
    FROM stream_latest_predictions LEFT JOIN same_day_actuals USING (group_key, datetime)
), margins AS (
    SELECT
        own.group_key,
        own.day,
        count(past.error) AS n_errors,
        list_sort(list(past.error), 'ASC', 'NULLS LAST')[(9 * count(past.error) + 18) // 10]
            AS margin
    FROM (SELECT DISTINCT group_key, day FROM scored) own
    LEFT JOIN scored past ON own.group_key = past.group_key AND own.day - past.day BETWEEN 1 AND 14
    GROUP BY own.group_key, own.day
)
SELECT
    group_key, datetime, predicted_ridership, n_errors,
    predicted_ridership - margin AS lower_bound,
    predicted_ridership + margin AS upper_bound,
    actual_ridership,
    error <= margin AS covered
FROM scored JOIN margins USING (group_key, day)
