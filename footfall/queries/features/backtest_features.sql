-- builds on: backtest_series
SELECT
    as_of, group_key, datetime,
    lag(ridership_4h, 42) OVER history AS entries_4h_last_week,
    lag(ridership_4h, 6) OVER history AS entries_4h_last_day,
    CASE WHEN count(ridership_4h) OVER day_before = 6
         THEN avg(ridership_4h) OVER day_before END AS rolling_mean_prev_day,
    hour(datetime)::INTEGER AS hour,
    (isodow(datetime) - 1)::INTEGER AS day_of_week
FROM (
    SELECT * FROM backtest_series
    UNION ALL
    SELECT DISTINCT as_of, group_key, as_of + to_hours(hour(datetime)), NULL::DOUBLE
    FROM backtest_series
)
WINDOW history AS (PARTITION BY as_of, group_key ORDER BY datetime),
       day_before AS (history ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING)
QUALIFY ridership_4h IS NULL
