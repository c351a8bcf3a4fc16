-- builds on: intervals
SELECT
    group_key,
    bucket_end,
    sum(CASE WHEN began = datetime THEN ridership
             ELSE ridership * shared_seconds / epoch(datetime - began) END) AS ridership
FROM (
    SELECT
        *,
        bucket_end - INTERVAL 4 HOUR AS bucket_start,
        epoch(least(datetime, bucket_end) - greatest(began, bucket_start)) AS shared_seconds
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('day', began)::TIMESTAMP, datetime + INTERVAL 4 HOUR, INTERVAL 4 HOUR
        )) AS bucket_end
        FROM intervals
        WHERE status = 'kept'
    )
)
WHERE shared_seconds > 0
   OR (began = datetime AND datetime > bucket_start AND datetime <= bucket_end)
GROUP BY group_key, bucket_end
