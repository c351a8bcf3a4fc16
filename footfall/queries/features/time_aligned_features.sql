-- builds on: ridership_series
SELECT
    present.group_key, present.datetime, present.ridership_4h,
    max(past.ridership_4h) FILTER (back = 168) AS entries_4h_last_week,
    max(past.ridership_4h) FILTER (back = 24) AS entries_4h_last_day,
    CASE WHEN count(past.ridership_4h) FILTER (back < 168) = 6
         THEN avg(past.ridership_4h) FILTER (back < 168) END AS rolling_mean_prev_day,
    hour(present.datetime)::INTEGER AS hour,
    (isodow(present.datetime) - 1)::INTEGER AS day_of_week
FROM (SELECT *, unnest([24, 28, 32, 36, 40, 44, 168]) AS back FROM ridership_series) AS present
LEFT JOIN ridership_series AS past
    ON past.group_key = present.group_key AND past.datetime = present.datetime - to_hours(back)
GROUP BY present.group_key, present.datetime, present.ridership_4h
