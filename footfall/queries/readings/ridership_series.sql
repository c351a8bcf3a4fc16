-- builds on: intervals
SELECT group_key, datetime, sum(ridership) AS ridership_4h
FROM intervals
WHERE status = 'kept'
GROUP BY group_key, datetime
