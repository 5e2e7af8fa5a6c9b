WITH month_ends AS (
    SELECT *, last_day(unnest(generate_series(
        date_trunc('month', origination_date), TIMESTAMP '2025-12-31', INTERVAL 1 MONTH))) AS month_end
    FROM loan_terms
    WHERE reportable
), paid AS (
    SELECT m.loan_id, month_end, coalesce(sum(cents), 0) AS paid_cents
    FROM month_ends AS m
    LEFT JOIN ledger ON ledger.loan_id = m.loan_id AND paid_on <= month_end
    GROUP BY ALL
), due AS (
    SELECT m.loan_id, month_end, count(due_date)::INTEGER AS installments_due
    FROM month_ends AS m
    LEFT JOIN due_dates AS d ON d.loan_id = m.loan_id AND due_date <= month_end
    GROUP BY ALL
)
SELECT
    loan_id,
    month_end,
    product_type,
    installments_due,
    paid_cents / 100 AS paid_amount,
    least(greatest(paid_cents, 0) // due_cents, term_months)::INTEGER AS installments_covered,
    if(installments_covered = term_months, 0, greatest(
        month_end - (origination_date + to_months(installments_covered + 1))::DATE, 0
    ))::INTEGER AS days_past_due,
    CASE
        WHEN days_past_due > 90 THEN 'over_90'
        WHEN days_past_due > 60 THEN '61_90'
        WHEN days_past_due > 30 THEN '31_60'
        WHEN days_past_due > 0 THEN '1_30'
        ELSE 'current'
    END AS bucket
FROM month_ends
JOIN paid USING (loan_id, month_end)
JOIN due USING (loan_id, month_end)
