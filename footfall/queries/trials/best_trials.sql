-- builds on: trial_table
SELECT
    search_id, record_id, count(*) OVER (PARTITION BY search_id) AS n_trials, rmse, mae,
    max_depth, min_child_weight, n_estimators, learning_rate, reg_alpha, reg_lambda
FROM trial_table
WHERE search_id IS NOT NULL AND rmse IS NOT NULL AND status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY rmse, record_id) = 1
