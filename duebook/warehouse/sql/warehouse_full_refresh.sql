-- reading loan_file_records as raw_loans
-- reading payment_file_records as raw_payments
WITH counts (table_name, layer, row_count, rows_in, orphan_payments) AS (
    SELECT 'raw_loans', 'raw', count(*), NULL::BIGINT, NULL::BIGINT FROM raw_loans
    UNION ALL
    SELECT 'raw_payments', 'raw', count(*), NULL, NULL FROM raw_payments
    UNION ALL
    SELECT 'stg_loans', 'staging', count(*), (SELECT count(*) FROM raw_loans), NULL FROM stg_loans
    UNION ALL
    SELECT 'stg_payments', 'staging', count(*), (SELECT count(*) FROM raw_payments), NULL
    FROM stg_payments
    UNION ALL
    SELECT 'dim_loans', 'modeled', count(*), NULL, NULL FROM dim_loans
    UNION ALL
    SELECT 'dim_customers', 'modeled', count(*), NULL, NULL FROM dim_customers
    UNION ALL
    SELECT 'dim_dates', 'modeled', count(*), NULL, NULL FROM dim_dates
    UNION ALL
    SELECT 'fct_payments', 'modeled', count(*), NULL, count(*) - count(customer_id) FROM fct_payments
    UNION ALL
    SELECT 'rpt_delinquency', 'modeled', count(*), NULL, NULL FROM rpt_delinquency
)
SELECT table_name, layer, row_count, rows_in, rows_in - row_count AS rows_rejected, orphan_payments
FROM counts
