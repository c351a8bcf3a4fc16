-- builds on: intervals
SELECT
    c_a, unit, scp,
    min(datetime) AS stuck_from,
    max(datetime) AS stuck_to,
    count(DISTINCT datetime) AS n_readings,
    entries,
    exits
FROM (
    SELECT *, count(*) FILTER (entries_diff <> 0 OR exits_diff <> 0)
                  OVER (PARTITION BY c_a, unit, scp ORDER BY position) AS stretch
    FROM intervals
)
GROUP BY c_a, unit, scp, stretch, entries, exits
HAVING stuck_to >= stuck_from + INTERVAL 24 HOUR
