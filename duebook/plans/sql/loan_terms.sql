-- The schedulable loans with their monthly rate and installment.
SELECT
    *,
    interest_rate / 1200 AS rate,
    principal_amount
        / list_sum([pow(1 + rate, -month) FOR month IN generate_series(1, term_months)])
        AS level_payment,
    greatest(round(level_payment::DECIMAL(38, 8), 2) * 100, 1)::HUGEINT AS due_cents,
    status IN ('active', 'default', 'charged_off') AS reportable
FROM dim_loans
WHERE principal_amount > 0 AND interest_rate BETWEEN 0 AND 100 AND term_months BETWEEN 1 AND 600
