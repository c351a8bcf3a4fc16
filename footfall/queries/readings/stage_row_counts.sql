-- builds on: intervals, ridership_series
SELECT 'loaded' AS stage, count(*) AS n_rows FROM raw_readings
UNION ALL SELECT 'usable', count(*) FROM intervals
UNION ALL SELECT 'differenced', count(*) FROM intervals WHERE position > 1
UNION ALL SELECT 'kept', count(*) FROM intervals WHERE status = 'kept'
UNION ALL SELECT 'series', count(*) FROM ridership_series
UNION ALL SELECT 'train', count(*) FROM ridership_series
    WHERE datetime < (SELECT max(datetime) - INTERVAL 24 HOUR FROM ridership_series)
UNION ALL SELECT 'validation', count(*) FROM ridership_series
    WHERE datetime >= (SELECT max(datetime) - INTERVAL 24 HOUR FROM ridership_series)
UNION ALL SELECT 'inference', count(DISTINCT group_key) * count(DISTINCT hour(datetime))
    FROM ridership_series
