SELECT record_no AS line_no, * EXCLUDE (origin, record_no)
FROM loan_record_borrowers
WHERE origin = 'file'
