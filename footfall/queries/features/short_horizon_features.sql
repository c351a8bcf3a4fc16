-- builds on: intervals
SELECT
    group_key, datetime, entries_4h,
    lag(entries_4h, 1) OVER history AS lag_1,
    lag(entries_4h, 6) OVER history AS lag_6,
    avg(entries_4h) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
    hour(datetime)::INTEGER AS hour,
    (isodow(datetime) - 1)::INTEGER AS day_of_week
FROM (
    SELECT c_a || '__' || unit AS group_key, datetime, coalesce(sum(ridership), 0) AS entries_4h
    FROM intervals
    GROUP BY 1, 2
)
WINDOW history AS (PARTITION BY group_key ORDER BY datetime)
QUALIFY row_number() OVER history >= 7
