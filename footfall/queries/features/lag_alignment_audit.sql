-- builds on: ridership_series
SELECT
    group_key,
    count(*) AS n_rows,
    count(day_back) AS n_daily_lags,
    count(*) FILTER (day_back <> datetime - INTERVAL 24 HOUR) AS n_daily_off,
    count(week_back) AS n_weekly_lags,
    count(*) FILTER (week_back <> datetime - INTERVAL 168 HOUR) AS n_weekly_off
FROM (
    SELECT
        *, lag(datetime, 6) OVER history AS day_back, lag(datetime, 42) OVER history AS week_back
    FROM ridership_series
    WINDOW history AS (PARTITION BY group_key ORDER BY datetime)
)
GROUP BY group_key
