WITH RECURSIVE period_ends AS (
    SELECT loan_id, period, (origination_date + to_months(period))::DATE AS ends_on
    FROM (
        SELECT *, unnest(generate_series(1, date_diff('month', origination_date, DATE '2025-12-31')))
            ::INTEGER AS period
        FROM loan_terms
    )
), paid_by AS MATERIALIZED (
    SELECT e.loan_id, period, coalesce(sum(dollars), 0) AS paid
    FROM period_ends AS e
    LEFT JOIN ledger ON ledger.loan_id = e.loan_id AND paid_on <= ends_on
    GROUP BY ALL
), rolled AS (
    SELECT loan_id, 0 AS period, rate, principal_amount AS balance, 0::DOUBLE AS interest,
        0::DECIMAL(38, 10) AS applied
    FROM loan_terms
    WHERE origination_date <= DATE '2025-12-31'
    UNION ALL
    SELECT r.loan_id, p.period, rate, balance + greatest(balance, 0) * rate - (paid - applied)::DOUBLE,
        interest + greatest(balance, 0) * rate, paid
    FROM rolled AS r
    JOIN paid_by AS p ON p.loan_id = r.loan_id AND p.period = r.period + 1
), totals AS (
    SELECT loan_id, sum(dollars) AS paid FROM ledger WHERE paid_on <= DATE '2025-12-31' GROUP BY ALL
), closing AS (
    SELECT *, balance - (coalesce(paid, 0) - applied)::DOUBLE AS final
    FROM rolled
    LEFT JOIN totals USING (loan_id)
    QUALIFY period = max(period) OVER (PARTITION BY loan_id)
)
SELECT
    loan_id,
    period AS periods,
    interest AS interest_charged,
    round(coalesce(paid, 0), 2)::DOUBLE AS paid_amount,
    if(abs(final) <= 0.005, 0, final) AS balance
FROM closing
