WITH cells AS (
    SELECT product_type, unnest((SELECT list(date) FROM dim_dates)) AS payment_date
    FROM (SELECT DISTINCT product_type FROM dim_loans)
), recent AS (
    SELECT
        product_type,
        paid_on + age::INTEGER AS payment_date,
        count(*) FILTER (age = 0) AS payments,
        sum(dollars) FILTER (age = 0) AS day_amount,
        sum(dollars) AS amount_30d,
        count(DISTINCT loan_id) AS loans
    FROM (
        SELECT product_type, loan_id, paid_on, dollars, unnest(range(30)) AS age
        FROM ledger
        JOIN dim_loans USING (loan_id)
    )
    GROUP BY ALL
)
SELECT
    product_type,
    payment_date,
    coalesce(recent.payments, 0) AS payments,
    round(coalesce(recent.day_amount, 0), 2)::DOUBLE AS day_amount,
    round(coalesce(recent.amount_30d, 0), 2)::DOUBLE AS amount_30d,
    round(sum(coalesce(recent.day_amount, 0)) OVER (
        PARTITION BY product_type, year(payment_date) ORDER BY payment_date
    ), 2)::DOUBLE AS amount_ytd,
    coalesce(loans, 0) AS paying_loans_30d
FROM cells
LEFT JOIN recent USING (product_type, payment_date)
