-- builds on: typed_records
SELECT
    request_date, page_no, position, c_a, unit, scp, line_name, division, midnight AS date, time,
    description, entries_number AS entries, exits
FROM typed_records
WHERE NOT has_bad_date
