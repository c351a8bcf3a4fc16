-- builds on: trial_table, load_best_params, stream_latest_predictions, forecast_errors
SELECT run_id, state, trials.*, files.*, stored.*, latest.*, live.*
FROM forecast_runs run,
    LATERAL (
        SELECT
            count(*) AS n_trials,
            first(record_id ORDER BY rmse, record_id) AS best_record_id,
            min(rmse) AS validation_rmse
        FROM trial_table JOIN (SELECT record_id, run_id FROM tracker_records) log USING (record_id)
        WHERE log.run_id = run.run_id
            AND search_id IS NOT NULL AND rmse IS NOT NULL AND status = 'FINISHED'
    ) trials,
    LATERAL (
        SELECT last(file_id ORDER BY written_at, file_id) AS param_file_id
        FROM param_files JOIN load_best_params USING (file_id)
        WHERE run_id = run.run_id AND is_valid
    ) files,
    LATERAL (
        SELECT count(*) AS n_predictions FROM stored_predictions WHERE run_id = run.run_id
    ) stored,
    LATERAL (
        SELECT count(*) AS n_current FROM stream_latest_predictions WHERE run_id = run.run_id
    ) latest,
    LATERAL (
        SELECT
            count(abs_error) AS n_obs,
            avg(abs_error) AS live_mae,
            sqrt(avg(squared_error)) AS live_rmse
        FROM forecast_errors
        WHERE run_id = run.run_id
    ) live
