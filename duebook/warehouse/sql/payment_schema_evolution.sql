WITH RECURSIVE nodes AS (
    SELECT line_no, unnest(['payment_method', 'metadata']) AS key_path,
        unnest([payment_method, metadata])::JSON AS value, 0 AS depth
    FROM payment_documents
    UNION ALL
    SELECT line_no, key_path || '.' || key,
        json_extract(value, '$.*')[list_position(json_keys(value), key)], depth + 1
    FROM (
        SELECT *, unnest(list_distinct(json_keys(value))) AS key
        FROM nodes
        WHERE json_type(value) = 'OBJECT'
    )
    WHERE NOT contains(key, '.')
)
SELECT
    line_no,
    key_path,
    if(min(kind) OVER own = max(kind) OVER own, kind, 'string') AS column_type,
    json_extract_string(value, '$') AS cell_value
FROM nodes
JOIN json_kinds ON type = json_type(value)
WHERE depth > 0 AND kind IN ('string', 'number', 'boolean') AND key_path NOT IN (
    'payment_method.type', 'payment_method.details', 'payment_method.details.last_four',
    'payment_method.details.bank', 'metadata.source', 'metadata.user_agent')
WINDOW own AS (PARTITION BY key_path)
