SELECT
    date_trunc('month', received_at)::DATE AS received_month,
    coalesce(reason, if(customer_id IS NULL, 'orphan', 'attributed')) AS outcome,
    count(*) AS row_count,
    round(coalesce(sum(amount::VARCHAR::DECIMAL(38, 10)), 0), 2)::DOUBLE AS total_amount
FROM judged_payments
LEFT JOIN dim_loans USING (loan_id)
GROUP BY ALL
