-- reading payment_file_records as raw_payments
SELECT * FROM stg_payments
