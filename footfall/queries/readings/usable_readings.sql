-- builds on: judged_readings
-- The clean readings, with all raw columns still beside them.
SELECT * REPLACE (exits_number AS exits), c_a || '_' || unit AS group_key
FROM judged_readings
WHERE reason IS NULL
