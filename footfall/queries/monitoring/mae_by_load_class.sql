-- builds on: monitoring_backfill
SELECT
    monitoring_date,
    load_class,
    list_position(['low', 'mid-low', 'mid-high', 'high'], load_class)::INTEGER AS class_order,
    count(*) AS n_groups,
    avg(mae) AS avg_mae,
    avg(ridership_mean) AS avg_ridership
FROM monitoring_backfill
GROUP BY ALL
