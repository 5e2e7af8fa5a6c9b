WITH copies AS (
    SELECT
        *,
        date_trunc('month', timestamp_utc)::DATE AS month_start,
        amount::VARCHAR::DECIMAL(38, 10) AS dollars,
        row_number() OVER (PARTITION BY payment_id ORDER BY timestamp_raw NULLS LAST, line_no) AS place
    FROM judged_payments
), counted AS (
    SELECT *, place = 1 AS final, place IS NOT DISTINCT FROM (
        SELECT min(place)
        FROM copies AS known
        WHERE known.kept_line_no = copies.kept_line_no
          AND known.received_at < copies.month_start + INTERVAL 1 MONTH
    ) AS closing
    FROM copies
    WHERE month_start IS NOT NULL AND (amount IS NOT NULL OR amount_text IS NULL)
)
SELECT
    month_start,
    count(*) FILTER (closing) AS closing_payments,
    count(*) FILTER (final AND NOT closing) AS added_payments,
    count(*) FILTER (closing AND NOT final) AS withdrawn_payments,
    count(*) FILTER (final) AS final_payments,
    round(coalesce(sum(dollars) FILTER (closing), 0), 2)::DOUBLE AS closing_amount,
    round(coalesce(sum(dollars) FILTER (final), 0), 2)::DOUBLE AS final_amount
FROM counted
WHERE closing OR final
GROUP BY month_start
