SELECT
    month_start,
    product_type,
    origination_channel,
    count(*) AS loans,
    sum(principal_amount) AS total_principal,
    total_principal / sum(sum(principal_amount)) OVER (PARTITION BY month_start) AS month_share,
    sum(principal_amount * interest_rate) FILTER (interest_rate BETWEEN 0 AND 100)
        / sum(principal_amount) FILTER (interest_rate BETWEEN 0 AND 100) AS weighted_rate,
    median(credit_score::DOUBLE) AS median_credit_score
FROM (SELECT *, date_trunc('month', origination_date)::DATE AS month_start FROM dim_loans)
WHERE principal_amount > 0
GROUP BY month_start, product_type, origination_channel
