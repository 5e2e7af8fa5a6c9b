SELECT
    earlier.product_type,
    earlier.bucket AS from_bucket,
    later.bucket AS to_bucket,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.product_type, earlier.bucket) AS roll_rate
FROM loan_month_arrears AS earlier
JOIN loan_month_arrears AS later
    ON later.loan_id = earlier.loan_id AND later.month_end = last_day(earlier.month_end + 1)
GROUP BY earlier.product_type, earlier.bucket, later.bucket
