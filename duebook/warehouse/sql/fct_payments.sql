SELECT
    payment_id,
    loan_id,
    customer_id,
    replace(timestamp_utc::DATE::VARCHAR, '-', '')::INTEGER AS payment_date_key,
    stg_payments.* EXCLUDE (payment_id, loan_id, timestamp_utc),
    timestamp_utc
FROM stg_payments
LEFT JOIN dim_loans USING (loan_id)
