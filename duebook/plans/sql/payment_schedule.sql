-- Balances are worked out backwards from the last one, which is 0; that way errors do not grow.
WITH RECURSIVE balances AS (
    SELECT loan_id, term_months AS installment_no, rate, level_payment, 0::DOUBLE AS closing_balance
    FROM loan_terms
    UNION ALL
    SELECT loan_id, installment_no - 1, rate, level_payment,
        (closing_balance + level_payment) / (1 + rate)
    FROM balances
    WHERE installment_no > 1
)
SELECT
    loan_id,
    installment_no,
    due_date,
    due_cents / 100 AS amount_due,
    b.rate * (closing_balance + b.level_payment) / (1 + b.rate) AS interest_part,
    b.level_payment - interest_part AS principal_part,
    closing_balance
FROM balances AS b
JOIN due_dates USING (loan_id, installment_no)
