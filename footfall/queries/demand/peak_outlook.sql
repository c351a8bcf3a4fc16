-- builds on: ridership_series, stream_latest_predictions
SELECT
    group_key,
    datetime::DATE AS forecast_date,
    datetime AS peak_at,
    predicted_ridership AS peak_ridership,
    usual_high,
    predicted_ridership > usual_high AS crowded
FROM stream_latest_predictions
JOIN (
    SELECT group_key, quantile_cont(peak, 0.9) AS usual_high
    FROM (
        SELECT group_key, max(ridership_4h) AS peak
        FROM ridership_series
        GROUP BY group_key, datetime::DATE
    )
    GROUP BY group_key
) USING (group_key)
WHERE datetime::DATE > (SELECT max(datetime)::DATE FROM ridership_series)
QUALIFY row_number() OVER (
    PARTITION BY group_key, datetime::DATE ORDER BY predicted_ridership DESC, datetime
) = 1
