WITH days AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))
        ::DATE AS received_date
    FROM raw_payments
), counts AS (
    SELECT received_date, count(received_at) AS row_count
    FROM days
    LEFT JOIN raw_payments ON received_at::DATE = received_date
    GROUP BY received_date
)
SELECT
    *,
    if(count(*) OVER earlier = 28, median(row_count) OVER earlier, NULL) AS baseline,
    CASE
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN row_count < baseline / 2 THEN 'low'
        WHEN row_count > baseline * 1.5 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM counts
WINDOW earlier AS (ORDER BY received_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
