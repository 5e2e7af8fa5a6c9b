SELECT payment_id, loan_id, amount, timestamp_utc, details.* EXCLUDE (line_no)
FROM judged_payments
JOIN flatten_payment_json AS details USING (line_no)
WHERE reason IS NULL
