-- Every raw payment with its typed values, the copy kept for its id, and why it is dropped, if so.
WITH read AS (
    SELECT
        * RENAME (amount AS amount_text),
        regexp_replace(amount, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed,
        if(regexp_full_match(
                regexp_replace(trimmed, '\d+(_\d+)*', '0', 'g'), '[+-]?(0\.?|0?\.0)([eE][+-]?0)?'),
            try_cast(replace(trimmed, '_', '') AS DOUBLE), NULL) AS number,
        first_value(line_no) OVER (PARTITION BY payment_id ORDER BY timestamp_raw NULLS LAST, line_no)
            AS kept_line_no
    FROM raw_payments
)
SELECT
    * EXCLUDE (trimmed, number),
    if(isfinite(number), number, NULL) AS amount,
    CASE
        WHEN line_no <> kept_line_no THEN 'duplicate_id'
        WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
        WHEN zone_form = 'invalid' THEN 'bad_timestamp'
    END AS reason
FROM read
JOIN normalize_payment_times USING (line_no)
