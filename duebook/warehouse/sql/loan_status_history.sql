WITH observations AS (
    SELECT loan_id, NULL::TIMESTAMP AS changed_at, status FROM dim_loans
    UNION ALL
    SELECT loan_id, changed_at, last(status ORDER BY update_id) FROM valid_loan_updates GROUP BY ALL
), openings AS (
    SELECT *
    FROM observations
    WINDOW in_time AS (PARTITION BY loan_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT
    loan_id,
    (row_number() OVER in_time)::INTEGER AS period_no,
    status,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY loan_id ORDER BY changed_at NULLS FIRST)
