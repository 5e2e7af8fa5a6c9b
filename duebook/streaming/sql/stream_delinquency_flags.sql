SELECT * FROM loan_delinquency_flags
