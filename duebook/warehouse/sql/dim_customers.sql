SELECT DISTINCT ON (customer_id) customer_id, credit_score, employment, annual_income, years_employed
FROM stg_loans
ORDER BY origination_date DESC, loan_id
