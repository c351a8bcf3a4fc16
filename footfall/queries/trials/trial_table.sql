SELECT
    record_id, search_id, experiment, status,
    date_diff('microsecond', started_at, ended_at) / 1e6 AS duration_seconds,
    list_filter(numbers, lambda e: e.key = 'max_depth')[-1].value AS max_depth,
    list_filter(numbers, lambda e: e.key = 'min_child_weight')[-1].value AS min_child_weight,
    list_filter(numbers, lambda e: e.key = 'n_estimators')[-1].value AS n_estimators,
    list_filter(numbers, lambda e: e.key = 'learning_rate')[-1].value AS learning_rate,
    list_filter(numbers, lambda e: e.key = 'reg_alpha')[-1].value AS reg_alpha,
    list_filter(numbers, lambda e: e.key = 'reg_lambda')[-1].value AS reg_lambda,
    list_filter(scores, lambda e: e.key = 'rmse')[-1].value AS rmse,
    list_filter(scores, lambda e: e.key = 'mae')[-1].value AS mae
FROM (
    SELECT
        *,
        list_transform(params, lambda p: {'key': p.key, 'value': CASE
            WHEN regexp_full_match(p.value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                 AND isfinite(TRY_CAST(p.value AS DOUBLE))
            THEN TRY_CAST(p.value AS DOUBLE) END}) AS numbers,
        list_transform(
            metrics, lambda m: {'key': m.key, 'value': CASE WHEN isfinite(m.value) THEN m.value END}
        ) AS scores
    FROM tracker_records
)
