SELECT
    payment_id,
    count(*) AS copies,
    kept_line_no,
    count(DISTINCT loan_id) AS distinct_loans,
    count(DISTINCT amount) AS distinct_amounts,
    count(DISTINCT timestamp_utc) AS distinct_instants,
    max(timestamp_utc) FILTER (line_no = kept_line_no) <= min(timestamp_utc) AS kept_is_earliest
FROM judged_payments
GROUP BY payment_id, kept_line_no
HAVING count(*) > 1
