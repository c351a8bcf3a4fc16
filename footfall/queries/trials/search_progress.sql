-- builds on: trial_table
SELECT
    search_id,
    (row_number() OVER in_order)::INTEGER AS trial_no,
    record_id,
    rmse,
    min(rmse) OVER in_order AS best_rmse,
    coalesce(rmse < coalesce(min(rmse) OVER earlier, 'infinity'), false) AS improved
FROM (
    SELECT
        record_id, trial.search_id, started_at,
        CASE WHEN trial.status = 'FINISHED' THEN trial.rmse END AS rmse
    FROM trial_table AS trial JOIN tracker_records USING (record_id)
)
WHERE search_id IS NOT NULL
WINDOW in_order AS (PARTITION BY search_id ORDER BY started_at, record_id),
       earlier AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
