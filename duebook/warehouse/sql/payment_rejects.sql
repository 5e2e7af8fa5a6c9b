SELECT line_no, payment_id, reason, if(reason = 'duplicate_id', kept_line_no, NULL) AS kept_line_no
FROM judged_payments
WHERE reason IS NOT NULL
