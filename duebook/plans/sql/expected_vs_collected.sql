WITH expected AS (
    SELECT product_type, date_trunc('month', due_date)::DATE AS month_start,
        count(*) AS n, sum(due_cents) / 100 AS total
    FROM due_dates
    WHERE reportable
    GROUP BY ALL
), collected AS (
    SELECT product_type, date_trunc('month', paid_on)::DATE AS month_start,
        count(*) AS n, round(sum(dollars), 2)::DOUBLE AS total
    FROM ledger
    JOIN loan_terms USING (loan_id)
    WHERE reportable AND paid_on IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_type,
    month_start,
    coalesce(expected.n, 0) AS installments,
    coalesce(collected.n, 0) AS payments,
    coalesce(expected.total, 0) AS expected_amount,
    coalesce(collected.total, 0) AS collected_amount,
    collected_amount / expected.total AS collection_ratio
FROM expected
FULL JOIN collected USING (product_type, month_start)
