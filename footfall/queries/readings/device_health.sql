-- builds on: intervals
SELECT
    c_a, unit, scp,
    count(*) AS n_readings,
    min(datetime) AS first_seen,
    max(datetime) AS last_seen,
    count(*) FILTER (status = 'negative') AS n_negative,
    count(*) FILTER (status = 'spike') AS n_spikes,
    count(*) FILTER (ridership = 0 AND datetime > began) AS n_idle,
    coalesce(sum(ridership) FILTER (status = 'kept'), 0) AS kept_ridership,
    max(date_diff('second', began, datetime)) AS longest_gap_seconds
FROM intervals
GROUP BY c_a, unit, scp
