SELECT * FROM stg_loans
