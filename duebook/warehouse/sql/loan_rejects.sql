SELECT line_no, loan_id, reason FROM judged_loans WHERE reason IS NOT NULL
