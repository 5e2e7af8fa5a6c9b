WITH RECURSIVE nodes AS (
    SELECT line_no, unnest(['payment_method', 'metadata']) AS key_path,
        unnest([payment_method, metadata])::JSON AS value, 0 AS depth
    FROM payment_documents
    UNION ALL
    SELECT line_no, key_path || '.' || key,
        json_extract(value, '$.*')[list_position(json_keys(value), key)], depth + 1
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM nodes WHERE json_type(value) = 'OBJECT')
)
SELECT
    key_path,
    kind AS value_kind,
    count(DISTINCT line_no) AS row_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    key_path IN ('payment_method.type', 'payment_method.details', 'payment_method.details.last_four',
        'payment_method.details.bank', 'metadata.source', 'metadata.user_agent') AS declared
FROM nodes
JOIN json_kinds ON type = json_type(value)
JOIN raw_payments USING (line_no)
WHERE depth > 0
GROUP BY key_path, kind
