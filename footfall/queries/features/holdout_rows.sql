-- builds on: build_train_features
-- The training features, with the last 24 hours marked for validation.
SELECT
    *,
    CASE WHEN datetime < max(datetime) OVER () - INTERVAL 24 HOUR
         THEN 'train' ELSE 'validation' END AS split
FROM build_train_features
