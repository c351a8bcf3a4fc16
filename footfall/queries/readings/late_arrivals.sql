SELECT
    *,
    sum(n_rows) OVER (PARTITION BY reading_date ORDER BY delay_days)
        / sum(n_rows) OVER (PARTITION BY reading_date) AS share_arrived
FROM (
    SELECT
        date::DATE AS reading_date,
        (received_at::DATE - date::DATE)::INTEGER AS delay_days,
        count(*) AS n_rows
    FROM raw_readings
    WHERE date IS NOT NULL
    GROUP BY ALL
)
