-- Every raw reading with its typed values, and the reason if it is not usable.
SELECT
    *,
    CASE WHEN regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN date::DATE + TRY_CAST(time AS TIME) END AS datetime,
    CASE WHEN regexp_full_match(exits, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
              AND isfinite(TRY_CAST(exits AS DOUBLE))
         THEN TRY_CAST(exits AS DOUBLE) END AS exits_number,
    CASE WHEN c_a IS NULL OR unit IS NULL OR scp IS NULL THEN 'no_device'
         WHEN date IS NULL THEN 'no_date'
         WHEN datetime IS NULL THEN 'bad_time'
         WHEN entries IS NULL OR NOT isfinite(entries) THEN 'bad_entries'
         WHEN exits_number IS NULL THEN 'bad_exits' END AS reason
FROM raw_readings
