-- Every day of every loan is judged by what had been paid before it.
WITH paid AS (
    SELECT loan_id, paid_on, sum(sum(cents)) OVER (PARTITION BY loan_id ORDER BY paid_on) AS so_far
    FROM ledger
    WHERE paid_on IS NOT NULL
    GROUP BY loan_id, paid_on
), calendar AS (
    SELECT loan_id, product_type, origination_date, term_months, due_cents, unnest(
        generate_series(origination_date, DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS today
    FROM loan_terms
    WHERE reportable
), judged AS (
    SELECT
        calendar.*,
        least(greatest(so_far, 0) // due_cents, term_months)::INTEGER AS covered,
        today - (origination_date + to_months(covered + 1))::DATE AS days_past_due
    FROM calendar
    ASOF LEFT JOIN paid ON paid.loan_id = calendar.loan_id AND today > paid_on
), late AS (
    SELECT *, today - (row_number() OVER (PARTITION BY loan_id ORDER BY today))::INTEGER AS run
    FROM judged
    WHERE covered < term_months AND days_past_due > 30
)
SELECT
    loan_id,
    product_type,
    min(today) AS first_day,
    least(max(today), DATE '2025-12-31') AS last_day,
    (last_day - first_day + 1)::INTEGER AS days,
    (max(days_past_due) FILTER (today <= DATE '2025-12-31'))::INTEGER AS peak_days_past_due,
    max(today) <= DATE '2025-12-31' AS cured
FROM late
GROUP BY loan_id, product_type, run
HAVING first_day <= DATE '2025-12-31'
