-- builds on: typed_records
SELECT
    request_date,
    count(*) FILTER (NOT has_bad_date) AS n_rows,
    count(*) FILTER (has_bad_date) AS n_quarantined,
    count(*) FILTER (NOT has_bad_date AND entries_number IS NULL) AS n_null_entries,
    coalesce(sum(entries_number) FILTER (NOT has_bad_date), 0) AS entries_total
FROM (SELECT DISTINCT request_date FROM feed_responses)
LEFT JOIN typed_records USING (request_date)
GROUP BY request_date
