-- builds on: short_horizon_features
SELECT
    CASE WHEN datetime <= TIMESTAMP '2022-05-03 23:59:59' THEN 'train' ELSE 'test' END AS split,
    *
FROM short_horizon_features
