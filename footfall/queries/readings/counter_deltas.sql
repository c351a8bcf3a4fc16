-- builds on: intervals
SELECT c_a, unit, scp, position, datetime, entries_diff, exits_diff, ridership, status
FROM intervals
