SELECT
    received_at::DATE AS received_date,
    count(*) AS row_count,
    count(*) - count(payment_id) AS null_ids,
    count(amount_text) - count(amount) AS bad_amounts,
    count(*) FILTER (amount <= 0) AS non_positive_amounts,
    count(*) FILTER (zone_form = 'invalid') AS bad_times,
    count(*) - count(dim_loans.loan_id) AS unknown_loans,
    count(*) FILTER (
        payment_id IS NULL OR (amount IS NULL AND amount_text IS NOT NULL) OR amount <= 0
        OR zone_form = 'invalid'
    ) AS faulty_rows,
    faulty_rows * 20 > row_count AS alert
FROM judged_payments
LEFT JOIN dim_loans USING (loan_id)
GROUP BY 1
