-- The two JSON columns of each raw payment, null unless they hold standard JSON.
SELECT line_no, documents[1] AS payment_method, documents[2] AS metadata
FROM (
    SELECT line_no, list_transform([payment_method, metadata], lambda text: if(
        json_valid(text) AND NOT regexp_matches(
            regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'),
        text, NULL)) AS documents
    FROM raw_payments
)
