-- builds on: build_train_features, build_inference_features
SELECT
    feature,
    side,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL) / count(*) AS missing_share,
    count(*) FILTER (value = 0) / count(*) AS zero_share,
    avg(value) AS mean_value
FROM (
    SELECT 'train' AS side, * FROM build_train_features
    UNION ALL
    SELECT 'inference', * FROM build_inference_features
)
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (entries_4h_last_week, entries_4h_last_day, rolling_mean_prev_day)
)
GROUP BY feature, side
