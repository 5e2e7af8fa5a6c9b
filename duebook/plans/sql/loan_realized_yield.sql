-- Plain bisection on the logarithm of the growth factor.
WITH RECURSIVE closed AS (
    SELECT * FROM dim_loans WHERE status = 'closed' AND principal_amount > 0
), receipts AS MATERIALIZED (
    SELECT loan_id, amount / principal_amount AS share, (paid_on - origination_date) / 365 AS years
    FROM ledger
    JOIN closed USING (loan_id)
    WHERE amount > 0 AND paid_on > origination_date
), search AS (
    SELECT loan_id, 0 AS step, -5::DOUBLE AS low, 10::DOUBLE AS width FROM closed
    UNION ALL
    SELECT loan_id, step + 1,
        if(sum(share * exp(least(-(low + width / 2) * years, 600))) >= 1, low + width / 2, low),
        width / 2
    FROM search
    JOIN receipts USING (loan_id)
    WHERE step < 55
    GROUP BY loan_id, step, low, width
), solved AS (
    SELECT loan_id, exp(low) AS growth FROM search WHERE step = 55
)
SELECT
    loan_id,
    interest_rate,
    (SELECT count(*) FROM receipts WHERE receipts.loan_id = closed.loan_id) AS receipts,
    if(round(growth, 10) BETWEEN 0.01 AND 100, growth, NULL) AS growth_factor
FROM closed
LEFT JOIN solved USING (loan_id)
