-- builds on: good_records
SELECT
    request_date, page_no, c_a, unit, scp, date, time,
    CASE WHEN earliest IS NULL THEN 'added'
         WHEN latest IS NULL THEN 'withdrawn'
         ELSE 'corrected' END AS change
FROM (
    SELECT
        request_date, page_no, c_a, unit, scp, date, time,
        list_sort(list(DISTINCT to_json([entries, exits])::VARCHAR) FILTER (is_first)) AS earliest,
        list_sort(list(DISTINCT to_json([entries, exits])::VARCHAR) FILTER (is_current)) AS latest
    FROM good_records
    GROUP BY ALL
)
WHERE earliest IS DISTINCT FROM latest
