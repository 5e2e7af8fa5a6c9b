SELECT fct_payments.* REPLACE (loans.customer_id AS customer_id)
FROM fct_payments
LEFT JOIN dim_loans_upsert AS loans USING (loan_id)
