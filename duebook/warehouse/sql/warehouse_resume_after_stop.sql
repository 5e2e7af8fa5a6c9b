-- reading loan_file_records as raw_loans
-- reading payment_file_records as raw_payments
SELECT * FROM rpt_delinquency
