WITH short AS (
    SELECT DISTINCT d.loan_id
    FROM due_dates AS d
    LEFT JOIN ledger ON ledger.loan_id = d.loan_id AND paid_on <= due_date + 30
    WHERE due_date + 30 <= DATE '2025-12-31'
    GROUP BY d.loan_id, installment_no, due_cents
    HAVING coalesce(sum(cents), 0) < installment_no * due_cents
)
SELECT
    product_type,
    count(*) AS total_loans,
    count(short.loan_id) AS delinquent_loans,
    round(delinquent_loans / total_loans * 100 * 100) / 100 AS delinquency_rate_pct,
    count(*) FILTER (is_delinquent_30) AS gap_flagged_loans,
    count(short.loan_id) FILTER (is_delinquent_30) AS flagged_by_both
FROM loan_terms
LEFT JOIN loan_delinquency_flags USING (loan_id, product_type)
LEFT JOIN short USING (loan_id)
WHERE reportable
GROUP BY product_type
