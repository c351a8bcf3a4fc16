-- The responses with status 200 whose body is a complete JSON array of objects.
SELECT
    *,
    row_number() OVER (page ORDER BY fetched_at, response_id) = 1 AS is_first,
    row_number() OVER (page ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM feed_responses
    WHERE status_code = 200
)
WHERE json_type(document) = 'ARRAY'
  AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
WINDOW page AS (PARTITION BY request_date, page_no)
