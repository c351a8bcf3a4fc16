SELECT datetime::DATE AS forecast_date, datetime, group_key, predicted_ridership, run_id
FROM stored_predictions
WHERE datetime IS NOT NULL AND run_id IN (SELECT run_id FROM forecast_runs WHERE state = 'success')
QUALIFY run_id = max(run_id) OVER (PARTITION BY datetime::DATE)
