WITH events AS (
    SELECT loan_id, payment_id, timestamp_utc, (
        lag(timestamp_utc) OVER (PARTITION BY loan_id ORDER BY timestamp_utc)
            >= timestamp_utc - INTERVAL 30 MINUTE
    ) IS NOT TRUE AS opens
    FROM judged_payments
    WHERE loan_id <> '' AND timestamp_utc IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY loan_id ORDER BY timestamp_utc) AS burst_no
    FROM events
)
SELECT
    loan_id,
    min(timestamp_utc) AS burst_start,
    max(timestamp_utc) AS burst_end,
    count(*) AS event_count,
    count(DISTINCT payment_id) AS distinct_payments
FROM numbered
GROUP BY loan_id, burst_no
HAVING count(*) >= 3
