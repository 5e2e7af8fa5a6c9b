SELECT
    product_type,
    coalesce(reason, 'accepted') AS outcome,
    count(*) AS row_count,
    round(coalesce(sum(principal_amount::VARCHAR::DECIMAL(38, 10)), 0), 2)::DOUBLE AS total_principal
FROM judged_loans
GROUP BY ALL
