SELECT
    file_id,
    is_valid,
    is_valid AND row_number() OVER (ORDER BY is_valid DESC, written_at DESC, file_id DESC) = 1
        AS is_current,
    CASE WHEN is_valid THEN trunc(numbers[1])::INTEGER END AS max_depth,
    CASE WHEN is_valid THEN trunc(numbers[2])::INTEGER END AS min_child_weight,
    CASE WHEN is_valid THEN trunc(numbers[3])::INTEGER END AS n_estimators,
    CASE WHEN is_valid THEN numbers[4] END AS learning_rate,
    CASE WHEN is_valid THEN numbers[5] END AS reg_alpha,
    CASE WHEN is_valid THEN numbers[6] END AS reg_lambda
FROM (
    SELECT
        file_id,
        written_at,
        list_transform(
            json_extract(CASE WHEN json_valid(body) THEN body END, [
                '$.max_depth', '$.min_child_weight', '$.n_estimators',
                '$.learning_rate', '$.reg_alpha', '$.reg_lambda'
            ]),
            lambda member: CASE WHEN json_type(member) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                THEN member::DOUBLE END
        ) AS numbers,
        coalesce(len(list_filter(numbers, lambda n: n BETWEEN 0 AND 1000000)) = 6, false)
            AS is_valid
    FROM param_files
)
