SELECT
    count(*) AS payments,
    count(*) - count(payment_date_key) AS null_date_keys,
    count(date_key) AS covered_payments,
    count(payment_date_key) - count(date_key) AS uncovered_payments,
    (SELECT count(*) FROM dim_dates) AS calendar_days,
    (SELECT count(*) FROM dim_dates) - count(DISTINCT date_key) AS days_without_payments
FROM fct_payments
LEFT JOIN dim_dates ON date_key = payment_date_key
