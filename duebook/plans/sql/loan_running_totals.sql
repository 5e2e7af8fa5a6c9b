SELECT
    loan_id,
    row_number() OVER in_order AS payment_no,
    payment_id,
    timestamp_utc,
    amount,
    round(sum(coalesce(dollars, 0)) OVER in_order, 2)::DOUBLE AS paid_to_date,
    if(principal_amount > 0, paid_to_date / principal_amount, NULL) AS principal_multiple
FROM ledger
JOIN dim_loans USING (loan_id)
WHERE timestamp_utc IS NOT NULL
WINDOW in_order AS (PARTITION BY loan_id ORDER BY timestamp_utc, payment_id NULLS LAST)
