WITH trimmed AS (
    SELECT origin, record_no, list_transform(
        [replace(replace(principal_amount, '$', ''), ',', ''), interest_rate, term_months],
        lambda text: regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS texts
    FROM loan_records
), read AS (
    SELECT *, list_transform(texts, lambda text: if(
        regexp_full_match(
            regexp_replace(text, '\d+(_\d+)*', '0', 'g'), '[+-]?(0\.?|0?\.0)([eE][+-]?0)?'),
        try_cast(replace(text, '_', '') AS DOUBLE), NULL)) AS numbers
    FROM trimmed
)
SELECT
    origin,
    record_no,
    if(isfinite(numbers[1]), numbers[1], NULL) AS principal_amount,
    if(isfinite(numbers[2]), numbers[2], NULL) AS interest_rate,
    if(regexp_full_match(texts[3], '[+-]?\d+(_\d+)*'), try_cast(numbers[3] AS INTEGER), NULL)
        AS term_months
FROM read
