-- builds on: ridership_series
SELECT
    *,
    row_number() OVER (ORDER BY total_ridership DESC, group_key) AS load_rank,
    total_ridership / nullif(sum(total_ridership) OVER (), 0) AS share
FROM (
    SELECT group_key, count(*) AS n_intervals, sum(ridership_4h) AS total_ridership
    FROM ridership_series
    GROUP BY group_key
)
