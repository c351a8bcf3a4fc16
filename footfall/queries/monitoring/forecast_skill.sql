-- builds on: ridership_series, stream_latest_predictions
SELECT
    today.datetime::DATE AS monitoring_date,
    count(*) AS n_obs,
    avg(abs(today.ridership_4h - predicted_ridership)) AS model_mae,
    avg(abs(today.ridership_4h - yesterday.ridership_4h)) AS naive_mae,
    model_mae / nullif(naive_mae, 0) AS mae_ratio
FROM ridership_series AS today
JOIN stream_latest_predictions USING (group_key, datetime)
JOIN ridership_series AS yesterday
    ON yesterday.group_key = today.group_key
   AND yesterday.datetime = today.datetime - INTERVAL 24 HOUR
GROUP BY monitoring_date
