-- builds on: monitoring_backfill
SELECT *, mae / nullif(ridership_mean, 0) AS relative_mae
FROM (
    SELECT group_key, count(*) AS n_days, avg(mae) AS mae, avg(ridership_mean) AS ridership_mean
    FROM monitoring_backfill
    WHERE mae IS NOT NULL
    GROUP BY group_key
)
