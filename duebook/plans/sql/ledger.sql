-- The facts with their date and with exact decimal amounts.
SELECT
    *,
    timestamp_utc::DATE AS paid_on,
    amount::VARCHAR::DECIMAL(38, 10) AS dollars,
    (round(dollars, 2) * 100)::HUGEINT AS cents
FROM fct_payments
