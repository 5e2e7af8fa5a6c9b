SELECT
    line_no,
    json_extract_string(payment_method, '$.type') AS payment_method_type,
    json_extract_string(payment_method, '$.details.last_four') AS payment_last_four,
    json_extract_string(payment_method, '$.details.bank') AS payment_bank,
    json_extract_string(metadata, '$.source') AS source,
    json_extract_string(metadata, '$.user_agent') AS user_agent
FROM payment_documents
