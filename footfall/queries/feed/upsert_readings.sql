-- builds on: clean_readings, feed_readings
SELECT
    c_a, unit, scp, datetime,
    coalesce(incoming.entries, kept.entries) AS entries,
    coalesce(incoming.exits, kept.exits) AS exits,
    CASE WHEN kept.entries IS NULL THEN 'inserted'
         WHEN incoming.entries <> kept.entries OR incoming.exits <> kept.exits THEN 'updated'
         ELSE 'unchanged' END AS action
FROM (
    SELECT DISTINCT ON (c_a, unit, scp, datetime) *
    FROM clean_readings ORDER BY entries DESC, exits DESC
) AS kept
FULL JOIN (
    SELECT DISTINCT ON (c_a, unit, scp, datetime) *
    FROM feed_readings ORDER BY entries DESC, exits DESC
) AS incoming USING (c_a, unit, scp, datetime)
