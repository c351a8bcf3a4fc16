-- builds on: monitoring_backfill
SELECT * EXCLUDE (load_class) FROM monitoring_backfill
