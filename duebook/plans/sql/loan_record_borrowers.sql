WITH repaired AS (
    SELECT
        origin,
        record_no,
        borrower_info,
        replace(regexp_replace(borrower_info, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '""', '"')
            AS unquoted,
        if(unquoted LIKE '{%', '', '{') || unquoted || if(unquoted LIKE '%}', '', '}') AS braced,
        regexp_replace(braced, ',[\s\v\x85\pZ]*}', '}', 'g') AS repaired_json
    FROM loan_records
), checked AS (
    SELECT *, if(
        json_valid(repaired_json) AND NOT regexp_matches(
            regexp_replace(repaired_json, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'),
        repaired_json, NULL) AS document
    FROM repaired
), listed AS (
    SELECT
        *,
        list_reverse(json_keys(document)) AS keys,
        list_reverse(json_extract(document, '$.*')) AS members
    FROM checked
), picked AS (
    SELECT
        *,
        members[list_position(keys, 'employment')] AS job,
        list_transform(['credit_score', 'annual_income', 'years_employed'], lambda key:
            regexp_replace(json_extract_string(members[list_position(keys, key)], '$'),
                '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS texts
    FROM listed
), read AS (
    SELECT *, list_transform(texts, lambda text: if(
        regexp_full_match(
            regexp_replace(text, '\d+(_\d+)*', '0', 'g'), '[+-]?(0\.?|0?\.0)([eE][+-]?0)?'),
        try_cast(replace(text, '_', '') AS DOUBLE), NULL)) AS numbers
    FROM picked
), judged AS (
    SELECT
        *,
        try_cast(round_even(numbers[1], 0) AS INTEGER) AS score,
        if(isfinite(numbers[2]), numbers[2], NULL) AS income,
        try_cast(round_even(numbers[3], 0) AS INTEGER) AS years,
        CASE
            WHEN borrower_info IS NULL THEN 'missing'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(job) NOT IN ('VARCHAR', 'NULL')
                OR (texts[1] IS NOT NULL AND score IS NULL)
                OR (texts[2] IS NOT NULL AND income IS NULL)
                OR (texts[3] IS NOT NULL AND years IS NULL) THEN 'bad_value'
            WHEN repaired_json = borrower_info THEN 'valid'
            ELSE 'repaired'
        END AS outcome,
        outcome IN ('valid', 'repaired') AS usable
    FROM read
)
SELECT
    origin,
    record_no,
    repaired_json,
    outcome,
    if(usable, score, NULL) AS credit_score,
    if(usable, json_extract_string(job, '$'), NULL) AS employment,
    if(usable, income, NULL) AS annual_income,
    if(usable, years, NULL) AS years_employed
FROM judged
