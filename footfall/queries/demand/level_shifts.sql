-- builds on: time_aligned_features
SELECT
    group_key,
    count(*) AS n_slots,
    sum(entries_4h_last_week) AS earlier_ridership,
    sum(ridership_4h) AS recent_ridership,
    recent_ridership / nullif(earlier_ridership, 0) AS ratio,
    (recent_ridership >= earlier_ridership * 1.25
        AND count(*) FILTER (ridership_4h > entries_4h_last_week) * 5 >= n_slots * 4)
    OR (recent_ridership * 1.25 <= earlier_ridership
        AND count(*) FILTER (ridership_4h < entries_4h_last_week) * 5 >= n_slots * 4) AS shifted
FROM time_aligned_features
WHERE entries_4h_last_week IS NOT NULL
  AND datetime > (SELECT max(datetime) - INTERVAL 7 DAY FROM time_aligned_features)
GROUP BY group_key
