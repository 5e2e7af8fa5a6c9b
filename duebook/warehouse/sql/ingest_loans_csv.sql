SELECT * EXCLUDE (line_no) FROM loan_file_records
