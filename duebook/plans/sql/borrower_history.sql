WITH snapshots AS (
    SELECT DISTINCT ON (customer_id, origination_date)
        *, to_json(struct_pack(credit_score, employment, annual_income, years_employed)) AS borrower
    FROM dim_loans
    WHERE customer_id IS NOT NULL
    ORDER BY loan_id
), openings AS (
    SELECT *
    FROM snapshots
    QUALIFY borrower IS DISTINCT
        FROM lag(borrower) OVER (PARTITION BY customer_id ORDER BY origination_date)
)
SELECT
    customer_id,
    origination_date AS valid_from,
    lead(origination_date) OVER (PARTITION BY customer_id ORDER BY origination_date) AS valid_to,
    credit_score,
    employment,
    annual_income,
    years_employed
FROM openings
