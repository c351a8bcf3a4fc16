-- builds on: judged_readings
SELECT c_a, unit, scp, date, time, entries, exits, received_at, reason
FROM judged_readings
WHERE reason IS NOT NULL
