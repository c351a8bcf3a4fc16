-- builds on: feed_records
-- Feed records with the date, the time and both counters read from text.
SELECT
    *,
    CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}') AND date NOT LIKE '0000%'
         THEN TRY_CAST(left(date, 10) AS DATE)::TIMESTAMP END AS midnight,
    date IS NOT NULL AND midnight IS NULL AS has_bad_date,
    CASE WHEN regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN midnight::DATE + TRY_CAST(time AS TIME) END AS datetime,
    CASE WHEN regexp_full_match(entries, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
              AND isfinite(TRY_CAST(entries AS DOUBLE))
         THEN TRY_CAST(entries AS DOUBLE) END AS entries_number,
    CASE WHEN regexp_full_match(exits, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
              AND isfinite(TRY_CAST(exits AS DOUBLE))
         THEN TRY_CAST(exits AS DOUBLE) END AS exits_number
FROM feed_records
