SELECT * EXCLUDE (origin, record_no, fault), record_no AS update_id
FROM typed_loan_records
WHERE origin = 'update' AND fault IS NULL
