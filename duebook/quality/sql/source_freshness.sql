SELECT 'loans' AS source, max(origination_date) AS newest, min(origination_date) AS oldest,
    count(*) AS row_count
FROM dim_loans
UNION ALL
SELECT 'payments', max(paid_on), min(paid_on), count(*) FROM ledger
