SELECT
    date_trunc('month', paid_on)::DATE AS month_start,
    source,
    count(*) AS payments,
    count(*) FILTER (method = 'ach') AS ach_payments,
    count(*) FILTER (method = 'card') AS card_payments,
    count(*) FILTER (method = 'check') AS check_payments,
    count(*) FILTER (method = 'wire') AS wire_payments,
    count(*) FILTER (method IS NULL OR method NOT IN ('ach', 'card', 'check', 'wire'))
        AS other_payments,
    round(coalesce(sum(dollars), 0), 2)::DOUBLE AS total_amount
FROM (SELECT *, lower(payment_method_type) AS method FROM ledger)
GROUP BY ALL
