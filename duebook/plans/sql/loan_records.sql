-- Loan records of both origins, which are read by the same rules.
SELECT 'file' AS origin, line_no AS record_no, NULL::TIMESTAMP AS changed_at, * EXCLUDE (line_no)
FROM raw_loans
UNION ALL BY NAME
SELECT DISTINCT 'update' AS origin, update_id AS record_no, * EXCLUDE (update_id)
FROM loan_updates
