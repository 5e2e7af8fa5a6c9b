SELECT
    payment_id,
    loan_id,
    ledger.customer_id,
    timestamp_utc,
    amount,
    due_cents / 100 AS amount_due,
    CASE
        WHEN paid_on < origination_date THEN 'before_origination'
        WHEN paid_on > (origination_date + to_months(term_months))::DATE + 30 THEN 'after_maturity'
        WHEN cents <= 0 THEN 'non_positive'
        WHEN cents * 10 < due_cents * 9 THEN 'underpaid'
        WHEN cents * 10 > due_cents * 11 THEN 'overpaid'
    END AS finding
FROM ledger
JOIN loan_terms USING (loan_id)
