WITH last_paid AS (
    SELECT loan_id, max(paid_on) AS last_payment_date
    FROM ledger
    WHERE amount > 0 AND paid_on <= DATE '2025-12-31'
    GROUP BY loan_id
)
SELECT
    loan_id,
    customer_id,
    product_type,
    last_payment_date,
    (DATE '2025-12-31' - greatest(last_payment_date, origination_date))::INTEGER AS silent_days,
    is_delinquent_30 IS TRUE AS flagged_by_gaps
FROM dim_loans
LEFT JOIN last_paid USING (loan_id)
LEFT JOIN loan_delinquency_flags USING (loan_id, product_type)
WHERE status = 'active' AND silent_days > 60
