-- builds on: usable_readings, ridership_series
SELECT
    *,
    max(ridership) OVER (by_day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
        AS week_ago_ridership,
    avg(ridership) OVER (by_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS mean_7d
FROM (
    SELECT
        coalesce(division, 'unknown') AS division,
        datetime::DATE AS service_date,
        sum(ridership_4h) AS ridership
    FROM ridership_series
    LEFT JOIN (
        SELECT group_key, division
        FROM usable_readings
        WHERE division IS NOT NULL
        GROUP BY group_key, division
        QUALIFY row_number() OVER (PARTITION BY group_key ORDER BY count(*) DESC, division) = 1
    ) USING (group_key)
    GROUP BY 1, 2
)
WINDOW by_day AS (PARTITION BY division ORDER BY service_date)
