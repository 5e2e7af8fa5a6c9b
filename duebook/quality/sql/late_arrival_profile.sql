WITH lags AS (
    SELECT
        source,
        list_sort(list((received_at::DATE - timestamp_utc::DATE)::INTEGER)) AS days,
        count(*) FILTER (date_trunc('month', received_at) > timestamp_utc) AS later_month_rows
    FROM raw_payments
    JOIN normalize_payment_times USING (line_no)
    JOIN flatten_payment_json USING (line_no)
    WHERE timestamp_utc IS NOT NULL
    GROUP BY source
)
SELECT
    source,
    len(days) AS row_count,
    len(list_filter(days, lambda lag: lag < 0)) AS post_dated_rows,
    later_month_rows,
    days[(len(days) * 50 + 99) // 100] AS lag_p50,
    days[(len(days) * 95 + 99) // 100] AS lag_p95,
    days[(len(days) * 99 + 99) // 100] AS lag_p99,
    days[-1] AS lag_max
FROM lags
