SELECT group_key, datetime, predicted_ridership, run_id
FROM stored_predictions
WHERE group_key IS NOT NULL AND datetime IS NOT NULL AND isfinite(predicted_ridership)
QUALIFY row_number() OVER (
    PARTITION BY group_key, datetime ORDER BY run_id DESC, predicted_ridership DESC
) = 1
