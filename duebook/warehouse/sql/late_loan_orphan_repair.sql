SELECT payment_id, loan_id, loans.customer_id, amount, loans.customer_id IS NOT NULL AS repaired
FROM orphan_payments
LEFT JOIN dim_loans_upsert AS loans USING (loan_id)
