-- builds on: typed_records
-- The feed records that are usable as readings.
SELECT
    request_date, c_a, unit, scp, datetime, entries_number AS entries, exits_number AS exits
FROM typed_records
WHERE c_a IS NOT NULL AND unit IS NOT NULL AND scp IS NOT NULL AND datetime IS NOT NULL
  AND entries_number IS NOT NULL AND exits_number IS NOT NULL
