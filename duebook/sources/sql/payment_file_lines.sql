-- Every JSON line that is not blank, with its event or why it is malformed.
-- DuckDB accepts trailing commas, NaN and Infinity, which standard JSON does not.
SELECT
    line_no,
    line_text,
    if(json_type(value) = 'OBJECT', value, NULL) AS event,
    CASE WHEN value IS NULL THEN 'not_json' WHEN event IS NULL THEN 'not_object' END AS reason
FROM (
    SELECT *, if(
        json_valid(line_text) AND NOT regexp_matches(
            regexp_replace(line_text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'),
        line_text, NULL) AS value
    FROM payment_json_lines
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
)
