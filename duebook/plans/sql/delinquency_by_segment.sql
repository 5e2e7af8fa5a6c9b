SELECT
    grouping(product_type, origination_channel, credit_band)::INTEGER AS total_level,
    product_type,
    origination_channel,
    credit_band,
    count(*) AS total_loans,
    count(*) FILTER (is_delinquent_30) AS delinquent_loans,
    round(delinquent_loans / total_loans * 100 * 100) / 100 AS delinquency_rate_pct
FROM (
    SELECT *, CASE
        WHEN credit_score >= 740 THEN '740_plus'
        WHEN credit_score >= 670 THEN '670_739'
        WHEN credit_score >= 580 THEN '580_669'
        WHEN credit_score < 580 THEN 'under_580'
        ELSE 'unknown'
    END AS credit_band
    FROM loan_delinquency_flags
    JOIN dim_loans USING (loan_id, product_type)
)
GROUP BY CUBE (product_type, origination_channel, credit_band)
HAVING count(*) > 0
