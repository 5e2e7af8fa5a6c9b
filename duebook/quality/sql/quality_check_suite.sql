WITH tables AS (
    SELECT 'stg_loans' AS table_name, count(*) AS row_count, count(DISTINCT loan_id) AS ids,
        max(origination_date)::TIMESTAMP AS newest, row_count BETWEEN 1000 AND 50000 AS in_bounds,
        ['no_null_ids', 'unique_ids', 'freshness', 'row_count', 'positive_principal',
            'valid_interest_rate', 'valid_product_type'] AS checks
    FROM stg_loans
    UNION ALL
    SELECT 'stg_payments', count(*), count(DISTINCT payment_id), max(timestamp_utc),
        count(*) BETWEEN 10000 AND 500000,
        ['no_null_ids', 'unique_ids', 'freshness', 'row_count', 'positive_amount']
    FROM stg_payments
    UNION ALL
    SELECT 'fct_payments', count(*), NULL, NULL, NULL, ['referential_integrity'] FROM fct_payments
), findings AS (
    SELECT table_name, check_name, count(*) AS n,
        string_agg(DISTINCT text_value, ',' ORDER BY text_value) AS texts
    FROM check_failing_rows
    GROUP BY ALL
), counted AS (
    SELECT *, CASE
        WHEN check_name = 'unique_ids' THEN row_count - ids
        WHEN check_name NOT IN ('freshness', 'row_count') THEN coalesce(n, 0)
    END AS bad_count
    FROM (SELECT *, unnest(checks) AS check_name FROM tables)
    LEFT JOIN findings USING (table_name, check_name)
)
SELECT
    table_name,
    check_name,
    if(check_name IN ('freshness', 'referential_integrity'), 'WARN', 'ERROR') AS severity,
    CASE check_name
        WHEN 'freshness' THEN row_count > 0
        WHEN 'row_count' THEN in_bounds
        WHEN 'referential_integrity' THEN true
        ELSE bad_count = 0
    END AS passed,
    row_count,
    bad_count,
    if(check_name = 'freshness', newest, NULL) AS newest_record,
    if(check_name = 'valid_product_type', coalesce(texts, 'none'), NULL) AS invalid_types,
    if(check_name = 'referential_integrity',
        round_even(bad_count * 10000 / greatest(row_count, 1), 0) / 100, NULL) AS orphan_pct
FROM counted
