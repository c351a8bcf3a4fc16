-- builds on: ridership_series
SELECT
    group_key, datetime, ridership_4h,
    lag(ridership_4h, 42) OVER history AS entries_4h_last_week,
    lag(ridership_4h, 6) OVER history AS entries_4h_last_day,
    CASE WHEN count(ridership_4h) OVER day_before = 6
         THEN avg(ridership_4h) OVER day_before END AS rolling_mean_prev_day,
    hour(datetime)::INTEGER AS hour,
    (isodow(datetime) - 1)::INTEGER AS day_of_week
FROM (
    SELECT *, false AS is_added FROM ridership_series
    UNION ALL
    SELECT
        group_key,
        (SELECT max(datetime)::DATE + 1 FROM ridership_series)
            + to_hours(unnest((SELECT list(DISTINCT hour(datetime)) FROM ridership_series))),
        0,
        true
    FROM (SELECT DISTINCT group_key FROM ridership_series)
)
WINDOW history AS (PARTITION BY group_key ORDER BY datetime),
       day_before AS (history ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING)
QUALIFY is_added
