WITH RECURSIVE flows AS (
    SELECT product_type, 0 AS months_ahead, bucket, count(*)::DOUBLE AS loans
    FROM loan_month_arrears
    WHERE month_end = DATE '2025-12-31'
    GROUP BY product_type, bucket
    UNION ALL
    SELECT f.product_type, months_ahead + 1, coalesce(to_bucket, bucket),
        sum(loans * coalesce(roll_rate, 1))
    FROM flows AS f
    LEFT JOIN delinquency_roll_rates AS r ON r.product_type = f.product_type AND from_bucket = bucket
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
), cells AS (
    SELECT *, unnest(['current', '1_30', '31_60', '61_90', 'over_90']) AS bucket
    FROM (SELECT DISTINCT product_type, months_ahead FROM flows)
)
SELECT product_type, months_ahead, bucket, coalesce(loans, 0) AS expected_loans
FROM cells
LEFT JOIN flows USING (product_type, months_ahead, bucket)
