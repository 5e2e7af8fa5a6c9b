WITH borrowed AS (
    SELECT
        customer_id,
        count(*) AS loans,
        count(*) FILTER (status = 'active') AS active_loans,
        round(sum(principal_amount::VARCHAR::DECIMAL(38, 10)), 2)::DOUBLE AS total_principal,
        count(*) FILTER (is_delinquent_30) AS delinquent_loans
    FROM dim_loans
    LEFT JOIN loan_delinquency_flags USING (loan_id)
    GROUP BY customer_id
), paid AS (
    SELECT customer_id, count(*) AS n, sum(dollars) AS total,
        min(timestamp_utc) AS first_payment, max(timestamp_utc) AS last_payment
    FROM ledger
    GROUP BY customer_id
)
SELECT
    customer_id,
    credit_score,
    loans,
    active_loans,
    total_principal,
    delinquent_loans,
    coalesce(n, 0) AS payments,
    round(coalesce(total, 0), 2)::DOUBLE AS total_paid,
    first_payment,
    last_payment
FROM dim_customers
JOIN borrowed USING (customer_id)
LEFT JOIN paid USING (customer_id)
