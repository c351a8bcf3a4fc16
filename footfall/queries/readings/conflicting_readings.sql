-- builds on: clean_readings
SELECT
    c_a, unit, scp, datetime,
    count(*) AS n_rows,
    count(DISTINCT (entries, exits)) AS n_versions,
    max(entries) - min(entries) AS entries_spread,
    max(exits) - min(exits) AS exits_spread
FROM clean_readings
GROUP BY c_a, unit, scp, datetime
HAVING n_rows > 1
