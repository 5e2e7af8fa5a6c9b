WITH newest AS (
    SELECT DISTINCT ON (loan_id) * EXCLUDE (changed_at) RENAME (update_id AS last_update_id)
    FROM valid_loan_updates
    ORDER BY changed_at DESC, update_id DESC
), changed AS (
    SELECT * EXCLUDE (last_update_id) FROM newest
    EXCEPT
    SELECT * FROM dim_loans
)
SELECT *, CASE
    WHEN loan_id NOT IN (SELECT loan_id FROM dim_loans) THEN 'inserted'
    WHEN loan_id IN (SELECT loan_id FROM changed) THEN 'updated'
    ELSE 'unchanged'
END AS change_type
FROM newest
UNION ALL
SELECT *, NULL, 'unchanged' FROM dim_loans ANTI JOIN newest USING (loan_id)
