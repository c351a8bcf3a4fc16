-- builds on: usable_readings
SELECT c_a, unit, scp, group_key, datetime, entries, exits FROM usable_readings
