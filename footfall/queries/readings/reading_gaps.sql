-- builds on: intervals
SELECT
    c_a, unit, scp,
    began AS gap_start,
    datetime AS gap_end,
    date_diff('second', began, datetime) // 14400 - 1 AS missed_readings,
    ridership,
    status
FROM intervals
WHERE datetime >= began + INTERVAL 8 HOUR
