-- builds on: typed_records
SELECT
    c_a, unit, scp, line_name, division, midnight AS date, time, description,
    entries_number AS entries, exits
FROM typed_records
WHERE request_date BETWEEN DATE '2022-05-19' - 14 AND DATE '2022-05-19' - 1
