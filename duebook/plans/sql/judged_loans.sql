SELECT
    * EXCLUDE (origin, record_no, changed_at),
    record_no AS line_no,
    CASE
        WHEN fault = 'missing_id' THEN fault
        WHEN record_no > min(record_no) OVER (PARTITION BY loan_id) THEN 'duplicate_id'
        ELSE fault
    END AS reason
FROM typed_loan_records
WHERE origin = 'file'
