-- An installment is settled on the first day from which the total paid never falls short of it.
WITH paid AS (
    SELECT loan_id, paid_on, sum(sum(cents)) OVER (PARTITION BY loan_id ORDER BY paid_on) AS so_far
    FROM ledger
    WHERE paid_on <= DATE '2025-12-31' AND cents IS NOT NULL
    GROUP BY loan_id, paid_on
), last_short AS (
    SELECT d.loan_id, installment_no, product_type, due_date, max(paid_on) AS short_on
    FROM due_dates AS d
    LEFT JOIN paid ON paid.loan_id = d.loan_id AND so_far < installment_no * due_cents
    WHERE reportable AND due_date <= DATE '2025-12-31'
    GROUP BY ALL
)
SELECT
    d.loan_id,
    installment_no,
    product_type,
    due_date,
    min(paid_on) AS settled_on,
    greatest(coalesce(min(paid_on), DATE '2025-12-31') - due_date, 0)::INTEGER AS days_late
FROM last_short AS d
LEFT JOIN paid ON paid.loan_id = d.loan_id AND paid_on > coalesce(short_on, DATE '-infinity')
GROUP BY d.loan_id, installment_no, product_type, due_date
