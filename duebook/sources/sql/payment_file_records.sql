SELECT
    line_no,
    json_extract_string(event, '$.payment_id') AS payment_id,
    json_extract_string(event, '$.loan_id') AS loan_id,
    json_extract_string(event, '$.amount') AS amount,
    json_extract_string(event, '$.timestamp') AS timestamp_raw,
    json_extract_string(event, '$.payment_method') AS payment_method,
    json_extract_string(event, '$.metadata') AS metadata
FROM payment_file_lines
WHERE reason IS NULL
