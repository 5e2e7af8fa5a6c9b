SELECT
    line_no,
    fields[1] AS loan_id,
    fields[2] AS customer_id,
    fields[3] AS product_type,
    fields[4] AS principal_amount,
    fields[5] AS interest_rate,
    fields[6] AS term_months,
    fields[7] AS origination_date,
    fields[8] AS origination_channel,
    fields[9] AS status,
    fields[10] AS borrower_info
FROM loan_file_lines
WHERE reason IS NULL
