WITH gaps AS (
    SELECT loan_id, timestamp_utc, timestamp_utc::DATE - previous::DATE AS days, previous
    FROM (
        SELECT *, lag(timestamp_utc) OVER (
            PARTITION BY loan_id ORDER BY timestamp_utc NULLS LAST) AS previous
        FROM stg_payments
    )
), per_loan AS (
    SELECT loan_id, count(*) AS n, max(timestamp_utc) AS newest, count(previous) > 0 AS has_gap,
        max(days) > 60 AS late
    FROM gaps
    GROUP BY loan_id
), judged AS (
    SELECT *, has_gap AND status IN ('active', 'default', 'charged_off') AS counts
    FROM dim_loans_upsert
    FULL JOIN per_loan USING (loan_id)
)
SELECT
    product_type,
    count(change_type) AS loans,
    coalesce(sum(n), 0)::BIGINT AS payments,
    max(newest) AS newest_payment,
    nullif(count(*) FILTER (counts), 0) AS total_loans,
    if(total_loans > 0, count(*) FILTER (counts AND late), NULL) AS delinquent_loans,
    round(delinquent_loans / total_loans * 100 * 100) / 100 AS delinquency_rate_pct
FROM judged
GROUP BY product_type
