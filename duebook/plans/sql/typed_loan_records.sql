-- Every loan record with its typed values and its first fault, whether or not its id is repeated.
SELECT
    origin,
    record_no,
    r.changed_at,
    r.loan_id,
    r.customer_id,
    lower(regexp_replace(r.product_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS product_type,
    n.principal_amount,
    n.interest_rate,
    n.term_months,
    d.origination_date,
    r.origination_channel,
    r.status,
    b.credit_score,
    b.employment,
    b.annual_income,
    b.years_employed,
    CASE
        WHEN coalesce(r.loan_id, '') = '' THEN 'missing_id'
        WHEN n.principal_amount IS NULL THEN 'bad_amount'
        WHEN d.date_form = 'missing' THEN 'null_required'
        WHEN d.date_form = 'invalid' THEN 'bad_date'
        WHEN r.product_type IS NULL OR r.borrower_info IS NULL THEN 'null_required'
        WHEN b.outcome = 'bad_json' THEN 'bad_borrower_json'
        WHEN n.interest_rate IS NULL OR n.term_months IS NULL THEN 'bad_number'
        WHEN b.outcome = 'bad_value' THEN 'bad_borrower_value'
    END AS fault
FROM loan_records AS r
JOIN loan_record_numbers AS n USING (origin, record_no)
JOIN loan_record_dates AS d USING (origin, record_no)
JOIN loan_record_borrowers AS b USING (origin, record_no)
