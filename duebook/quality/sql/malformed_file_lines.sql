SELECT 'loans' AS source, line_no, reason, line_text FROM loan_file_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'payments', line_no, reason, line_text FROM payment_file_lines WHERE reason IS NOT NULL
