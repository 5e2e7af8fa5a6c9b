WITH orphans AS (
    SELECT
        loan_id,
        lower(regexp_replace(loan_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelling,
        count(*) AS payments,
        round(coalesce(sum(dollars), 0), 2)::DOUBLE AS total_amount,
        max(timestamp_utc) AS last_payment
    FROM ledger
    WHERE customer_id IS NULL
    GROUP BY loan_id
), spellings AS (
    SELECT lower(regexp_replace(loan_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelling,
        min(loan_id) AS alike
    FROM dim_loans
    GROUP BY ALL
), explained AS (
    SELECT *, CASE
        WHEN coalesce(loan_id, '') = '' THEN 'missing_loan_id'
        WHEN loan_id IN (SELECT loan_id FROM dim_loans) THEN 'loan_without_customer'
        WHEN loan_id IN (SELECT loan_id FROM raw_loans) THEN 'loan_rejected'
        WHEN alike IS NOT NULL THEN 'id_spelling'
        ELSE 'unknown_loan'
    END AS cause
    FROM orphans
    LEFT JOIN spellings USING (spelling)
)
SELECT loan_id, cause, if(cause = 'id_spelling', alike, NULL) AS suggested_loan_id,
    payments, total_amount, last_payment
FROM explained
