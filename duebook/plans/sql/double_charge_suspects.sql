WITH charges AS (
    SELECT
        payment_id,
        loan_id,
        amount,
        timestamp_utc,
        lag(payment_id) OVER in_order AS previous_payment_id,
        (epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER in_order)) / 1e6 AS seconds_apart
    FROM stg_payments
    WHERE loan_id <> '' AND timestamp_utc IS NOT NULL AND amount > 0
    WINDOW in_order AS (PARTITION BY loan_id, amount ORDER BY timestamp_utc, payment_id NULLS LAST)
)
SELECT *, EXISTS (
    SELECT 1
    FROM stg_payments AS r
    WHERE r.loan_id = c.loan_id
      AND r.amount = -c.amount
      AND r.timestamp_utc BETWEEN c.timestamp_utc AND c.timestamp_utc + INTERVAL 168 HOUR
) AS reversed
FROM charges AS c
WHERE seconds_apart <= 600
