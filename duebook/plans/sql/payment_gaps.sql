SELECT
    payment_id,
    loan_id,
    product_type,
    timestamp_utc,
    lag(timestamp_utc) OVER (
        PARTITION BY loan_id ORDER BY timestamp_utc NULLS LAST, payment_id NULLS LAST
    ) AS prev_payment,
    (timestamp_utc::DATE - prev_payment::DATE)::INTEGER AS days_since_prev
FROM fct_payments
JOIN reportable_loans USING (loan_id)
QUALIFY prev_payment IS NOT NULL
