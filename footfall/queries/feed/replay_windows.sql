SELECT
    run_id,
    as_of,
    as_of - 14 AS window_start,
    as_of - 1 AS window_end,
    CASE WHEN as_of IS NOT NULL THEN coalesce(sum(n), 0)::BIGINT END AS n_readings,
    CASE WHEN as_of IS NOT NULL THEN coalesce(
        list(strftime(as_of - back::INTEGER, '%Y-%m-%d') ORDER BY back DESC) FILTER (n IS NULL), []
    ) END AS missing_days
FROM (
    SELECT
        run_id,
        replace(strftime(triggered_at, '2022-%m-%d'), '-02-29', '-02-28')::DATE AS as_of,
        unnest(range(1, 15)) AS back
    FROM forecast_runs
)
LEFT JOIN (SELECT date::DATE AS day, count(*) AS n FROM raw_readings GROUP BY ALL)
    ON day = as_of - back::INTEGER
GROUP BY run_id, as_of
