-- builds on: holdout_rows
SELECT
    group_key, datetime, split, group_code, entries_4h_last_week, entries_4h_last_day,
    rolling_mean_prev_day, hour, day_of_week, ridership_4h
FROM holdout_rows
LEFT JOIN (
    SELECT group_key, row_number() OVER (ORDER BY group_key) - 1 AS group_code
    FROM (SELECT DISTINCT group_key FROM holdout_rows WHERE split = 'train')
) USING (group_key)
