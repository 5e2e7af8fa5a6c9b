SELECT * EXCLUDE (line_no, fault, reason) FROM judged_loans WHERE reason IS NULL
