SELECT datetime, group_key, predicted_ridership
FROM stored_predictions
WHERE datetime::DATE = DATE '2022-05-19'
