SELECT
    CASE grouping(product_type, year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' WHEN 7 THEN 'product'
        ELSE 'total'
    END AS grain,
    product_type,
    year,
    quarter,
    month,
    count(*) AS payments,
    count(DISTINCT ledger.customer_id) AS paying_customers,
    round(coalesce(sum(dollars), 0), 2)::DOUBLE AS total_amount
FROM ledger
JOIN dim_dates ON date_key = payment_date_key
LEFT JOIN dim_loans USING (loan_id)
GROUP BY ROLLUP (product_type, year, quarter, month)
HAVING count(*) > 0
