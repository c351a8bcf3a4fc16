-- builds on: good_responses
-- The objects of every good response, current or not.
SELECT
    response_id, position, request_date, page_no, is_first, is_current,
    record ->> 'c_a' AS c_a,
    record ->> 'unit' AS unit,
    record ->> 'scp' AS scp,
    record ->> 'line_name' AS line_name,
    record ->> 'division' AS division,
    record ->> 'date' AS date,
    record ->> 'time' AS time,
    record ->> 'description' AS description,
    record ->> 'entries' AS entries,
    record ->> 'exits' AS exits
FROM (
    SELECT
        response_id, request_date, page_no, is_first, is_current,
        unnest(json_extract(document, '$[*]')) AS record,
        unnest(range(json_array_length(document)::BIGINT))::INTEGER AS position
    FROM good_responses
)
