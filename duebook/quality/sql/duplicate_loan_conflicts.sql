WITH cells AS (
    SELECT
        loan_id,
        unnest(range(9)) AS position,
        unnest(['customer_id', 'product_type', 'principal_amount', 'interest_rate', 'term_months',
            'origination_date', 'origination_channel', 'status', 'borrower_info']) AS name,
        unnest([customer_id, product_type, principal_amount, interest_rate, term_months,
            origination_date, origination_channel, status, borrower_info]) AS value
    FROM raw_loans
), differing AS (
    SELECT loan_id, string_agg(name, ',' ORDER BY position) AS names
    FROM (
        SELECT loan_id, position, name
        FROM (SELECT DISTINCT * FROM cells)
        GROUP BY ALL
        HAVING count(*) > 1
    )
    GROUP BY loan_id
), distinct_rows AS (
    SELECT loan_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM raw_loans)
    GROUP BY loan_id
)
SELECT
    loan_id,
    count(*) AS copies,
    min(line_no) AS first_line_no,
    versions,
    coalesce(names, '') AS differing_columns,
    first(fault IS NOT NULL ORDER BY line_no) AND bool_or(fault IS NULL) AS good_copy_lost
FROM judged_loans
JOIN distinct_rows USING (loan_id)
LEFT JOIN differing USING (loan_id)
WHERE loan_id <> ''
GROUP BY loan_id, versions, names
HAVING count(*) > 1
