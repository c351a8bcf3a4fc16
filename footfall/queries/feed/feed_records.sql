-- builds on: good_records
SELECT * EXCLUDE (is_first, is_current) FROM good_records WHERE is_current
