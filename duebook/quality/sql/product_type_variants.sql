SELECT
    raw_value,
    lower(regexp_replace(raw_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS product_type,
    (product_type IN ('personal', 'auto', 'mortgage', 'student')) IS TRUE AS accepted,
    row_count
FROM (SELECT product_type AS raw_value, count(*) AS row_count FROM raw_loans GROUP BY ALL)
