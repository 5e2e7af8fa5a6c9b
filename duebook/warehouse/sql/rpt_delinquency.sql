SELECT
    product_type,
    count(*) AS total_loans,
    count(*) FILTER (is_delinquent_30) AS delinquent_loans,
    round(delinquent_loans / total_loans * 100 * 100) / 100 AS delinquency_rate_pct
FROM loan_delinquency_flags
GROUP BY product_type
ORDER BY product_type
