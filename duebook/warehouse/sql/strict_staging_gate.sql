WITH rejects AS (
    SELECT 'stg_loans' AS table_name, line_no, reason,
        reason IN ('null_required', 'bad_number', 'bad_borrower_value') AS fatal
    FROM loan_rejects
    UNION ALL
    SELECT 'stg_payments', line_no, reason, reason <> 'duplicate_id' FROM payment_rejects
)
SELECT
    table_name,
    count(*) FILTER (fatal) = 0 AS published,
    count(*) FILTER (fatal) AS fatal_rows,
    count(*) FILTER (NOT fatal) AS tolerated_rows,
    min(line_no) FILTER (fatal) AS first_fatal_line_no,
    arg_min(reason, line_no) FILTER (fatal) AS first_fatal_reason
FROM (VALUES ('stg_loans'), ('stg_payments')) AS tables (table_name)
LEFT JOIN rejects USING (table_name)
GROUP BY table_name
