WITH shaped AS (
    SELECT
        origin,
        record_no,
        regexp_replace(origination_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
        CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN 'iso'
            WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d{4}') THEN 'month_name'
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN 'us'
        END AS shape,
        CASE
            WHEN text LIKE '%0000%' THEN NULL
            WHEN shape = 'iso' THEN try_strptime(text, '%Y-%m-%d')
            WHEN shape = 'month_name' THEN try_strptime(text, '%d-%b-%Y')
            WHEN shape = 'us' THEN try_strptime(text, '%m/%d/%Y')
        END::DATE AS day
    FROM loan_records
)
SELECT
    origin,
    record_no,
    day AS origination_date,
    CASE WHEN text IS NULL THEN 'missing' WHEN day IS NULL THEN 'invalid' ELSE shape END AS date_form
FROM shaped
