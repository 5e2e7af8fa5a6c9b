SELECT 'stg_loans' AS table_name, 'positive_principal' AS check_name, loan_id AS record_id,
    principal_amount AS number_value, NULL::VARCHAR AS text_value
FROM stg_loans WHERE principal_amount <= 0
UNION ALL
SELECT 'stg_loans', 'valid_interest_rate', loan_id, interest_rate, NULL
FROM stg_loans WHERE interest_rate NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'stg_loans', 'valid_product_type', loan_id, NULL, product_type
FROM stg_loans WHERE product_type NOT IN ('personal', 'auto', 'mortgage', 'student')
UNION ALL
SELECT 'stg_payments', 'no_null_ids', payment_id, NULL, NULL
FROM stg_payments WHERE payment_id IS NULL
UNION ALL
SELECT 'stg_payments', 'positive_amount', payment_id, amount, NULL
FROM stg_payments WHERE amount <= 0
UNION ALL
SELECT 'fct_payments', 'referential_integrity', payment_id, NULL, loan_id
FROM fct_payments ANTI JOIN dim_loans USING (loan_id)
