WITH rules AS (
    SELECT line_no, event, unnest([
        {parent: '', key: 'payment_id', allowed: ['string']},
        {parent: '', key: 'loan_id', allowed: ['string']},
        {parent: '', key: 'timestamp', allowed: ['string']},
        {parent: '', key: 'amount', allowed: ['number', 'string']},
        {parent: '', key: 'payment_method', allowed: ['object']},
        {parent: '', key: 'metadata', allowed: ['object', 'absent', 'null']},
        {parent: '.payment_method', key: 'type', allowed: ['string']},
        {parent: '.payment_method', key: 'details', allowed: ['object', 'absent', 'null']},
        {parent: '.payment_method.details', key: 'last_four', allowed: ['string', 'absent', 'null']},
        {parent: '.payment_method.details', key: 'bank', allowed: ['string', 'absent', 'null']},
        {parent: '.metadata', key: 'source', allowed: ['string', 'absent', 'null']},
        {parent: '.metadata', key: 'user_agent', allowed: ['string', 'absent', 'null']}
    ], max_depth := 2)
    FROM payment_file_lines
)
SELECT line_no, ltrim(parent || '.' || key, '.') AS field_path, coalesce(kind, 'absent') AS found
FROM rules
LEFT JOIN json_kinds ON type = json_type(event, '$' || parent || '.' || key)
WHERE json_type(event, '$' || parent) = 'OBJECT' AND NOT list_contains(allowed, found)
