-- builds on: good_responses, typed_records
SELECT
    request_date,
    n_responses,
    n_failed,
    n_responses - n_failed - coalesce(n_good, 0) AS n_broken,
    n_pages,
    n_pages - coalesce(n_good_pages, 0) AS n_lost_pages,
    coalesce(records, 0) AS n_records,
    coalesce(bad_dates, 0) AS n_bad_dates,
    CASE WHEN n_lost_pages > 0 THEN 'incomplete'
         WHEN n_bad_dates > 0 THEN 'bad_dates'
         WHEN n_records = 0 THEN 'empty'
         ELSE 'ok' END AS verdict
FROM (
    SELECT request_date, count(*) AS n_responses, count(*) FILTER (status_code <> 200) AS n_failed,
           count(DISTINCT page_no) AS n_pages
    FROM feed_responses GROUP BY request_date
)
LEFT JOIN (
    SELECT request_date, count(*) AS n_good, count(DISTINCT page_no) AS n_good_pages
    FROM good_responses GROUP BY request_date
) USING (request_date)
LEFT JOIN (
    SELECT request_date, count(*) AS records, count(*) FILTER (has_bad_date) AS bad_dates
    FROM typed_records GROUP BY request_date
) USING (request_date)
