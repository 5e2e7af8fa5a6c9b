WITH early AS (
    SELECT DISTINCT ON (payment_id) line_no
    FROM raw_payments
    WHERE received_at < TIMESTAMP '2025-07-01'
    ORDER BY timestamp_raw NULLS LAST, line_no
), readable AS (
    SELECT
        date_trunc('month', timestamp_utc)::DATE AS payment_month,
        (payment_month BETWEEN DATE '2025-04-01' AND DATE '2025-06-01') IS TRUE AS backfilled,
        early.line_no IS NOT NULL AS stored,
        if(backfilled, reason IS NULL, stored) AS final,
        amount::VARCHAR::DECIMAL(38, 10) AS dollars
    FROM judged_payments
    LEFT JOIN early USING (line_no)
    WHERE (amount IS NOT NULL OR amount_text IS NULL) AND zone_form <> 'invalid'
)
SELECT
    payment_month,
    backfilled,
    count(*) FILTER (stored) AS payments_before,
    count(*) FILTER (final) AS payments,
    round(coalesce(sum(dollars) FILTER (final), 0), 2)::DOUBLE AS total_amount
FROM readable
GROUP BY payment_month, backfilled
HAVING payments > 0
