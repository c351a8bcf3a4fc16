-- builds on: intervals
SELECT
    unit,
    datetime::DATE AS service_date,
    sum(entries_diff) AS entries,
    sum(exits_diff) AS exits,
    sum(ridership) AS ridership,
    count(DISTINCT (c_a, scp)) AS n_devices
FROM intervals
WHERE status = 'kept'
GROUP BY ALL
